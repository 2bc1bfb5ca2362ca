"""Serialize NumPy arrays into binary payloads to avoid per-row shuffle overhead.

Shuffling one row per token costs about 40 bytes and a microsecond per token. Batching tokens with
the same destination into a compressed payload reduces the size to about 6 bytes per token.
"""

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from tallydiff.llm.arrays import find_equal_runs, lengths_to_offsets

SHARD_PAYLOAD_SCHEMA = "shard long, data binary"
_CODEC = ("zstd", 3)
_HEADER_ENTRY = np.dtype([("type", "S1"), ("bytes", "<u4")])


def pack_arrays(arrays: Sequence[np.ndarray]) -> bytes:
    """Serialize one-dimensional numeric arrays of any length into one compressed payload."""
    header = np.array(
        [(array.dtype.char, array.nbytes) for array in arrays], _HEADER_ENTRY
    )
    body = pa.Codec(*_CODEC).compress(
        b"".join(array.tobytes() for array in arrays), asbytes=True
    )
    return bytes([len(arrays)]) + header.tobytes() + body


def unpack(data: bytes) -> list[np.ndarray]:
    """Deserialize a payload into read-only arrays."""
    header = np.frombuffer(data, _HEADER_ENTRY, data[0], 1)
    offsets = lengths_to_offsets(header["bytes"]).tolist()
    body = pa.Codec(*_CODEC).decompress(
        data[1 + header.nbytes :], offsets[-1], asbytes=True
    )
    parts = zip(header["type"].tolist(), offsets, offsets[1:])
    return [
        np.frombuffer(body[start:end], type_code.decode())
        for type_code, start, end in parts
    ]


def unpack_and_concat(payloads: Iterable[bytes]) -> list[np.ndarray]:
    """Deserialize one or more payloads and concatenate their corresponding columns."""
    return [np.concatenate(parts) for parts in zip(*map(unpack, payloads))]


def partition_by_shard(shards: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """Pack rows into one payload per destination shard, preserving row order within each shard."""
    # Downcast so that NumPy uses radix sort, which is several times faster.
    shard_keys = shards.astype(np.min_scalar_type(shards.max(initial=0)))
    order = np.argsort(shard_keys, kind="stable")
    starts, lengths = find_equal_runs(shard_keys[order])
    shard_rows = (
        order[start : start + n] for start, n in zip(starts.tolist(), lengths.tolist())
    )
    payloads = pa.array(
        [pack_arrays([column[rows] for column in columns]) for rows in shard_rows],
        pa.binary(),
    )
    return pa.record_batch(
        {"shard": shards[order[starts]].astype(np.int64), "data": payloads}
    )
