"""Test BPE against the tokenizers package, and the pair index against one-at-a-time merging."""

import hashlib
import json
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tallydiff.llm import bpe
from tallydiff.llm.bpe import Vocabulary, decoded, encode_documents
from tallydiff.llm.pair_index import MergeTable, apply_merges
from tallydiff.llm.queries import bpe_round_trip
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, random_text
from tests.support import assert_same_rows, make_df, read_stored_rows, to_tuples

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXT_FRAGMENTS = [
    *"aaeinst  \n\t\r'.,!#<|>019AZ",
    *"\u00e9\u00a0\u0085\u2028\u3000\x1c\u0301\u00df\u0130\u03a3\u1e9e\u212a",
    *["'s", "'LL", "the", "</w>", "<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"],
    *["\u1100\u1161", "\u4f60", "\U0001f600", "\u00bd", "\u0663", "\U00010d50"],
]


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def expected_round_trip(name, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    for text in texts:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        yield ids, tokenizer.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_round_trip_matches_reference_with_small_blocks(monkeypatch, name):
    monkeypatch.setattr(bpe, "_BLOCK_BYTES", 200_000)
    monkeypatch.setattr(bpe, "_CHUNKS_PER_STEP", 64)
    rng = random.Random(1)
    vocabulary = Vocabulary(get_tokenizer_path(name))
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(3000)
    ]
    actual = [
        pair
        for ids in vocabulary.encode(pa.array(texts))
        for pair in zip(ids.to_pylist(), vocabulary.decode(ids).to_pylist())
    ]
    assert actual == list(expected_round_trip(name, texts))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_encodes_and_decodes_edge_case_rows(spark, name):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, random_text(1, 100_000)]),
        (4, "one"),
        (None, "no id"),
    ]
    vocabulary = Vocabulary(get_tokenizer_path(name))
    encoded_df = encode_documents(make_documents_df(spark, rows), vocabulary)
    round_trips = expected_round_trip(name, [text for _, text in rows])
    expected = [
        (row[0], len(ids), ids, text) for row, (ids, text) in zip(rows, round_trips)
    ]
    assert_same_rows(encoded_df.select("*", decoded("ids", vocabulary)), expected)


def test_byte_level_decoder_restores_text_and_replaces_invalid_utf8(spark):
    vocabulary = Vocabulary(get_tokenizer_path("byte_bpe_50k.json"))
    (ids,) = vocabulary.encode(pa.array(EDGE_CASE_TEXTS))
    assert vocabulary.decode(ids).to_pylist() == [
        text or "" for text in EDGE_CASE_TEXTS
    ]
    ids_df = make_df(spark, [([127],), (None,), ([0, None],)], "ids array<int>")
    assert to_tuples(ids_df.select(decoded("ids", vocabulary))) == [
        ("\ufffd",),
        ("",),
        (None,),
    ]


def test_sample_document_digests_match_reference(spark, sample_dir):
    doc_ids, texts = zip(*read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    expected = [
        (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in hash_inputs))
        for doc_id, (ids, text) in zip(
            doc_ids, expected_round_trip(TOKENIZER_FILES[0], texts)
        )
        for hash_inputs in [(np.array(ids, "<u4").tobytes(), text.encode())]
    ]
    assert_same_rows(bpe_round_trip(spark, sample_dir), expected)


def test_pair_index_matches_greedy_merging():
    rng, merges = random.Random(2), {}
    while len(merges) < 60:
        n_symbols = 3 + len(merges) // 4
        merges.setdefault(
            (rng.randrange(n_symbols), rng.randrange(n_symbols)), 3 + len(merges)
        )

    def merge_greedily(word):
        while candidates := [
            (merges[p], i) for i, p in enumerate(zip(word, word[1:])) if p in merges
        ]:
            symbol, index = min(candidates)
            word = [*word[:index], symbol, *word[index + 2 :]]
        return word

    words = [rng.choices(range(3), [5, 2, 1], k=rng.randint(1, 25)) for _ in range(500)]
    merge_table = MergeTable(
        np.array([(*pair, symbol) for pair, symbol in merges.items()])
    )
    ids, lengths = apply_merges(
        np.concatenate(words), np.array(list(map(len, words))), merge_table
    )
    assert [word_ids.tolist() for word_ids in np.split(ids, lengths.cumsum()[:-1])] == [
        *map(merge_greedily, words)
    ]


def test_rejects_unsupported_tokenizer_config(tmp_path):
    config = json.loads(Path(get_tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="prefix space"):
        Vocabulary(str(tmp_path / "prefixed.json"))
