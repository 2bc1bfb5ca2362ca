"""Hashed word and character n-gram features, and the labelled sample that models are fitted on."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydiff.llm.arrays import (
    lengths_to_offsets,
    lengths_to_run_ids,
    sum_by_run,
    mix64,
    split_by_weight,
)
from tallydiff.llm.parcels import pack_arrays, unpack
from tallydiff.llm.text_block import Grams, TextBlock, iter_text_blocks
from tallydiff.plans.workspace import materialize

_BUCKET_BITS = 20
BUCKETS = 1 << _BUCKET_BITS
_REPEAT_NGRAM_SIZES = (2, 5)
_STEM_BYTES = (4, 6)
# Scale ratio features to be comparable with word presence features, which have value 1.
_FREQUENCY_SCALE = 16.0
_REPEAT_SCALE = 3.0
_ADJACENT_REPEAT_SCALE = 10.0
_ENTRIES_PER_BATCH = 1 << 19


@dataclass(frozen=True)
class SampleLimits:
    """Maximum number of labelled rows and total non-zero features in a training sample."""

    rows: int = 8_000
    features: int = 12_000_000


@dataclass(frozen=True)
class SparseRows:
    """A row-major sparse matrix; ``lengths`` holds the number of entries in each row."""

    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def __getitem__(self, rows: slice) -> "SparseRows":
        start = self.lengths[: rows.start or 0].sum()
        entries = slice(start, start + self.lengths[rows].sum())
        return SparseRows(
            self.columns[entries], self.values[entries], self.lengths[rows]
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per column."""
        product = np.zeros(len(self.lengths))
        for rows, batch in self._parts():
            product[rows] = sum_by_run(
                weights[batch.columns] * batch.values, batch.lengths
            )
        return product

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one weight per row."""
        product = np.zeros(n_columns)
        for rows, batch in self._parts():
            scaled = np.repeat(row_weights[rows], batch.lengths) * batch.values
            product += np.bincount(batch.columns, scaled, n_columns)
        return product

    def squared_norms(self, n_columns: int) -> np.ndarray:
        """Return the sum of squares of each column."""
        partial_sums = (
            np.bincount(batch.columns, batch.values**2, n_columns)
            for _, batch in self._parts()
        )
        return sum(partial_sums, np.zeros(n_columns))

    def with_columns(self, column_mask: np.ndarray) -> "SparseRows":
        """Select the columns in ``column_mask`` and reindex them from zero."""
        entry_mask = column_mask[self.columns]
        lengths = np.zeros_like(self.lengths)
        for rows, batch in self._parts():
            lengths[rows] = sum_by_run(column_mask[batch.columns], batch.lengths)
        columns = (np.cumsum(column_mask, dtype=np.int32) - 1)[self.columns[entry_mask]]
        return SparseRows(columns, self.values[entry_mask], lengths)

    def _parts(self) -> Iterator[tuple[slice, "SparseRows"]]:
        """Yield batches of rows, so that no temporary array is as large as the matrix."""
        for rows in split_by_weight(self.lengths, _ENTRIES_PER_BATCH):
            yield rows, self[rows]


def compute_linear_scores(
    block: TextBlock, words: Grams, weights: np.ndarray
) -> np.ndarray:
    """Return each text's dot product with ``weights``, without building its feature vector."""
    return sum(
        sum_by_run(weights[buckets], counts) * value
        for buckets, counts, value in _iter_feature_families(block, words)
    )


def build_labelled_sample(
    docs: DataFrame, labels: DataFrame, label: Column, limits: SampleLimits
) -> DataFrame:
    """Return packed features and integer labels for a reproducible random sample within ``limits``.

    Null labels and labels without a document are ignored. For a duplicate ``doc_id``, the minimum
    label and the maximum text are used.
    """
    sampled_labels = (
        labels.select("doc_id", label.cast("int").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
        .withColumn("draw", F.xxhash64("doc_id"))
        .orderBy("draw")
        .limit(limits.rows)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "label")
        .agg(F.make_valid_utf8(F.max("text")).alias("text"))
    )
    schema = "draw long, label int, length long, vector binary"
    sample = materialize(texts.mapInArrow(_build_feature_vectors, schema), "sample")

    sizes = sample.select("draw", "length").toArrow().sort_by("draw")
    selected_draws = sizes["draw"].to_numpy()[
        np.cumsum(sizes["length"].to_numpy()) <= limits.features
    ]
    within_limit = (
        F.col("draw") <= int(selected_draws[-1])
        if len(selected_draws)
        else F.lit(False)
    )
    return sample.where(within_limit)


def sample_to_matrix(sample: pa.Table) -> tuple[SparseRows, np.ndarray]:
    """Convert :func:`build_labelled_sample` output to features and labels, in random ``draw`` order."""
    order = np.argsort(sample["draw"].to_numpy())
    offsets = lengths_to_offsets(sample["length"].to_numpy()[order])
    columns = np.empty(offsets[-1], np.int32)
    values = np.empty(offsets[-1], np.float32)
    for row, start, end in zip(order, offsets, offsets[1:]):
        column_deltas, values[start:end] = unpack(sample["vector"][row].as_py())
        columns[start:end] = np.cumsum(column_deltas)
    return (
        SparseRows(columns, values, np.diff(offsets)),
        sample["label"].to_numpy()[order],
    )


def fit_on_sample(
    sample: DataFrame, fit: Callable[[SparseRows, np.ndarray], Sequence[np.ndarray]]
) -> list[np.ndarray]:
    """Call ``fit`` on the features and labels from :func:`build_labelled_sample`; return its arrays.

    The fit runs in a single task, with memory bounded by the sample limits, and only its result is
    collected. ``fit`` is called even if the sample is empty.
    """

    def fit_and_pack(table: pa.Table) -> pa.Table:
        return pa.table({"model": [pack_arrays(fit(*sample_to_matrix(table)))]})

    fitted = sample.groupBy().applyInArrow(fit_and_pack, "model binary").toArrow()
    if not fitted.num_rows:
        fitted = fit_and_pack(sample.limit(0).toArrow())
    return unpack(fitted["model"][0].as_py())


def _iter_feature_families(
    block: TextBlock, words: Grams
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each feature family's hash buckets, with the entry count and entry value per text.

    Words are binary presence features, so an informative word is not diluted by a long text. So are
    their stems, which generalise across inflections of a word. Word bigrams and character n-grams
    use term frequency. No weighting of individual n-grams can capture repetition, so the fractions
    of duplicate word n-grams and of immediately repeated words get their own buckets.
    """
    ones = np.ones(len(words.counts), np.int64)
    families = [
        (grams.distinct(), ones) for grams in (words, *block.stems(_STEM_BYTES))
    ]
    for grams in (words.windows(2), *block.character_grams()):
        families.append((grams, _FREQUENCY_SCALE / np.maximum(grams.counts, 1)))
    text_level_feature = Grams(ones.astype(np.uint64), ones)
    for grams in map(words.windows, _REPEAT_NGRAM_SIZES):
        repeats = grams.counts - grams.distinct().counts
        families.append(
            (text_level_feature, _REPEAT_SCALE * repeats / np.maximum(grams.counts, 1))
        )
    adjacent_repeats = sum_by_run(*words.windows(2, np.equal))
    families.append(
        (
            text_level_feature,
            _ADJACENT_REPEAT_SCALE * adjacent_repeats / np.maximum(words.counts, 1),
        )
    )
    multipliers = mix64(np.arange(len(families), dtype=np.uint64)) | 1
    for multiplier, (grams, value) in zip(multipliers, families):
        buckets = grams.hashes * multiplier >> (64 - _BUCKET_BITS)
        yield buckets.view(np.int64), grams.counts, value


def _build_feature_vectors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, block in iter_text_blocks(batch["text"]):
            entry_indices, entry_values = [], []
            for buckets, counts, value in _iter_feature_families(block, block.words()):
                entry_indices.append(lengths_to_run_ids(counts) * BUCKETS + buckets)
                entry_values.append(np.repeat(value, counts))
            flat_indices, inverse = np.unique(
                np.concatenate(entry_indices), return_inverse=True
            )
            values = np.bincount(inverse, np.concatenate(entry_values)).astype(
                np.float32
            )
            columns = (flat_indices % BUCKETS).astype(np.int32)
            lengths = np.bincount(flat_indices // BUCKETS)
            vectors = [
                pack_arrays(
                    [
                        np.diff(columns[start:end], prepend=np.int32(0)),
                        values[start:end],
                    ]
                )
                for start, end in pairwise(lengths_to_offsets(lengths))
            ]
            yield pa.record_batch(
                {
                    "draw": batch["draw"][rows],
                    "label": batch["label"][rows],
                    "length": lengths,
                    "vector": vectors,
                }
            )
