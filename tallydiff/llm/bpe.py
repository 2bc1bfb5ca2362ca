"""BPE encoding and decoding with a published byte-level vocabulary.

Each task processes its partition in large blocks. It deduplicates a block's words, applies the
merges to all of them at once using the pair occurrence index, and maps the results back to the
texts. No shuffle is needed. The ``tokenizers`` package supplies only the file's normaliser and
pre-tokenizer, because the vocabulary depends on their Unicode tables.
"""

import json
import re
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallydiff.llm.arrays import lengths_to_offsets, sum_by_run, split_by_weight
from tallydiff.llm.pair_index import MergeTable, apply_merges
from tallydiff.llm.text_block import TextBlock, iter_text_blocks

_BLOCK_BYTES = 12 << 20
_CHUNKS_PER_STEP = 1 << 15
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_ENDS_WORD = np.isin(np.arange(256), list(b'\r\n.,;:!?")*#$%&'))
# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_OF_CHARACTER = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + n): byte
    for n, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))
}


class Vocabulary:
    """A byte-level BPE vocabulary from a tokenizer file, with an optional end-of-word suffix."""

    def __init__(self, path: str):
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_spec(spec)
        # Load an empty model: the package's copy of the merges is unused and takes a lot of memory.
        empty_model = {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        tokenizer = Tokenizer.from_str(json.dumps(spec | empty_model))
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special_ids = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        token_to_id = spec["model"]["vocab"]
        word_suffix = spec["model"]["end_of_word_suffix"] or ""
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        merges = [
            (token_to_id[left], token_to_id[right], token_to_id[left + right])
            for left, right in pairs
        ]
        self._merges = MergeTable(np.array(merges, np.int32).reshape(-1, 3))
        self._inner_ids, self._final_ids = np.zeros((2, 0x200), np.int32)
        for character in _BYTE_OF_CHARACTER:
            self._inner_ids[ord(character)] = token_to_id[character]
            self._final_ids[ord(character)] = token_to_id[character + word_suffix]

        self._restores_bytes = spec["decoder"] is not None
        id_to_bytes = {
            token_id: self._spelling(token) for token, token_id in token_to_id.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(n) for n in range(max(id_to_bytes) + 1)]
        )

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield each text's token ids in batches, in input order. Nulls are treated as empty."""
        for _, block in iter_text_blocks(texts, _BLOCK_BYTES):
            yield from self._encode_block(block)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text.

        With a byte-level decoder, the bytes are restored and invalid UTF-8 becomes U+FFFD.
        Without a decoder, the tokens are returned verbatim, separated by spaces.
        """
        offsets = lengths_to_offsets(pc.fill_null(ids.value_lengths(), 0).to_numpy())
        tokens = pa.ListArray.from_arrays(offsets, self._spellings.take(ids.flatten()))
        joined = pc.binary_join(
            tokens, b"" if self._restores_bytes else b" "
        ).to_pylist()
        return pa.array(
            [text and text.decode(errors="replace") for text in joined], pa.string()
        )

    def _spelling(self, token: str) -> bytes:
        return (
            bytes(map(_BYTE_OF_CHARACTER.get, token))
            if self._restores_bytes
            else token.encode()
        )

    def _encode_block(self, block: TextBlock) -> Iterator[pa.ListArray]:
        chunks, text_offsets = _split_into_chunks(block)
        # Otherwise Arrow's pool retains the hash table's memory, and NumPy cannot reuse it.
        pa.default_memory_pool().release_unused()
        chunk_token_ids = self._encode_distinct(chunks.dictionary)
        for rows in split_by_weight(np.diff(text_offsets), _CHUNKS_PER_STEP):
            batch_offsets = text_offsets[rows.start : rows.stop + 1]
            ids = chunk_token_ids.take(
                chunks.indices[batch_offsets[0] : batch_offsets[-1]]
            )
            yield pa.ListArray.from_arrays(
                ids.offsets.take(batch_offsets - batch_offsets[0]), ids.values
            )

    def _encode_distinct(self, chunks: pa.Array) -> pa.ListArray:
        batches = (
            self._symbols(chunks[start : start + _CHUNKS_PER_STEP].to_pylist())
            for start in range(0, len(chunks) + 1, _CHUNKS_PER_STEP)
        )
        symbols, word_lengths, words_per_chunk = map(np.concatenate, zip(*batches))
        ids, ids_per_word = apply_merges(symbols, word_lengths, self._merges)
        return pa.ListArray.from_arrays(
            lengths_to_offsets(sum_by_run(ids_per_word, words_per_chunk)), ids
        )

    def _symbols(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the unmerged ids of all words, the word lengths and the word count per chunk."""
        words, chunk_offsets, special_ids = [], [0], {}
        for chunk in chunks:
            for part in self._special.split(chunk):
                if part in self._special_ids:
                    # Use a single-symbol placeholder word, which no merge can apply to.
                    special_ids[len(words)] = self._special_ids[part]
                    words.append("!")
                else:
                    normalized = (
                        self._normalizer.normalize_str(part)
                        if self._normalizer
                        else part
                    )
                    words += [
                        word for word, _ in self._splitter.pre_tokenize_str(normalized)
                    ]
            chunk_offsets.append(len(words))
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        word_ends = np.cumsum(lengths) - 1
        symbols = self._inner_ids[code_points]
        symbols[word_ends] = self._final_ids[code_points[word_ends]]
        symbols[word_ends[list(special_ids)]] = list(special_ids.values())
        return symbols, lengths, np.diff(chunk_offsets)


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each document's ``text`` and return ``doc_id``, ``n_tokens`` and ``ids``.

    The ids match the ``tokenizers`` package with no special tokens added, no truncation and no
    padding. They are returned as an array, or if ``packed`` as little-endian unsigned 32-bit
    integers, ready for a training shard. ``round_trip`` adds ``decoded``, the text the ids decode to.

    A null text has no tokens. Duplicate rows and rows with a null ``doc_id`` are encoded as usual,
    and other columns are ignored. Long texts are encoded in full, and empty input returns no rows.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset = 0
            for ids in vocabulary.encode(batch["text"]):
                columns = {
                    "doc_id": batch["doc_id"].slice(offset, len(ids)),
                    "n_tokens": ids.value_lengths().cast(pa.int64()),
                    "ids": _pack_token_ids(ids) if packed else ids,
                }
                if round_trip:
                    columns["decoded"] = vocabulary.decode(ids)
                yield pa.record_batch(columns)
                offset += len(ids)

    schema = f"doc_id long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        encode_batches, f"{schema}, decoded string" if round_trip else schema
    )


def decoded(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token id arrays to text using :meth:`Vocabulary.decode`.

    A null array is treated as empty, a null id makes the text null, and an unknown id fails the job.
    """

    @F.arrow_udf("string")
    def decode(id_lists: pa.Array) -> pa.Array:
        return vocabulary.decode(id_lists)

    return decode(ids)


def _split_into_chunks(block: TextBlock) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts into independently encodable chunks; return them and each text's chunk offsets.

    The splits are safe because no word spans a visible character and a following space, or an ASCII
    letter and a following line break or common punctuation mark.
    """
    data = block.data
    is_visible_end = (data > 0x20) & (data < 0x7F)
    # Include two-byte characters from U+00C0 onwards, none of which are whitespace.
    is_visible_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible_end[:-1] & (data[1:] == 0x20)
    is_boundary[1:-1] |= _IS_LETTER[data[:-1]] & _ENDS_WORD[data[1:]]
    is_boundary[block.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )
    return chunks.dictionary_encode(), np.searchsorted(offsets, block.offsets)


def _pack_token_ids(ids: pa.ListArray) -> pa.Array:
    offsets = (4 * lengths_to_offsets(ids.value_lengths().to_numpy())).astype(np.int32)
    values = ids.flatten().to_numpy().astype("<u4")
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(ids), buffers)


def _validate_tokenizer_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    unsupported_token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if model["type"] != "BPE" or any(map(model.get, unsupported_options)):
        raise ValueError(
            f"Only plain BPE models are supported, without {', '.join(unsupported_options)}"
        )
    if last_step.get("type") != "ByteLevel" or last_step["add_prefix_space"]:
        raise ValueError(
            "Only byte-level vocabularies without a prefix space are supported"
        )
    if spec["decoder"] and spec["decoder"]["type"] != "ByteLevel":
        raise ValueError(f"Unsupported decoder: {spec['decoder']['type']}")
    for token in spec["added_tokens"]:
        chunks, _ = _split_into_chunks(TextBlock(pa.array([token["content"]])))
        if len(chunks) != 1 or any(map(token.get, unsupported_token_options)):
            raise ValueError(f"Unsupported added token: {token['content']}")
