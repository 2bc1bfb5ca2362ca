"""Near-duplicate detection with DartMinHash signatures, LSH banding and exact verification.

No step enumerates all pairs in a bucket, and no bucket is truncated or collected into one task:

1. Exact duplicates are collapsed, and the distinct texts are bucketed by signature band.
2. Each text is assigned to a size-bounded batch (``pack``) under the representative (``leader``) of
   its main buckets. Each batch is verified exactly, together with its representative. This resolves
   clusters of near duplicates in linear time.
3. Buckets that still span multiple components are filtered by signature, in a grid of size-bounded
   cells that skips pairs within the largest component. Candidate pairs are verified exactly in the
   partition (``tile``) for their two batches, only once regardless of how many buckets they share.

Verification returns spanning forests, which are merged by distributed connected components.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydiff.llm.arrays import combine, lengths_to_offsets
from tallydiff.llm.components import UnionFind, connected_components
from tallydiff.llm.dart_minhash import SIGNATURE_LENGTH, compute_dart_signatures
from tallydiff.llm.documents import deduplicate_by_key
from tallydiff.llm.shingles import (
    build_shingles,
    pairwise_weighted_jaccard,
    count_bag_items,
)
from tallydiff.llm.text_block import text_slices
from tallydiff.plans.groups import with_group_totals
from tallydiff.plans.joins import skew_join
from tallydiff.plans.workspace import materialize

# A verification batch holds about 512 short texts, or this many shingles of longer ones.
_PACK_SHINGLES = 1 << 18
_LEAST_TEXT_LOAD = 512
_CELL_SIDE = 1024
_MOST_BROADCAST_IDS = 2_000_000
# Maximum false negative rate of each of the two candidate filters for a pair at the threshold.
_MISS_CHANCE = 2e-5


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if the weighted Jaccard similarity of their shingles is at least ``threshold``.
    Shingles are weighted by frequency. The default ``band_rows`` suits thresholds of 0.75 and
    above; reduce it for lower thresholds.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 4

    @property
    def bands(self) -> int:
        """Number of LSH bands, and therefore of buckets per text."""
        return SIGNATURE_LENGTH // self.band_rows

    @property
    def least_shared_bands(self) -> int:
        """Minimum number of buckets that matching texts share with high probability."""
        return _binomial_lower_bound(self.bands, self.threshold**self.band_rows)

    @property
    def least_agreement(self) -> int:
        """Minimum number of signature values that matching texts share with high probability."""
        return _binomial_lower_bound(SIGNATURE_LENGTH, self.threshold)


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document to a cluster of near duplicates.

    Returns ``doc_id``, ``class_id`` (the smallest id in its connected component) and ``kept``
    (whether the two are equal).

    Every match is verified exactly. The false negative rate is below 1 in 25,000 for a pair at the
    threshold and drops sharply as similarity increases. Case and whitespace are ignored. A text
    shorter than a shingle matches only texts with the same words, and all texts without words,
    including null, form one cluster. Rows with a null id are dropped, rows that share an id are
    treated as one document with multiple texts, and other columns are ignored. Long texts are not
    truncated, and empty input produces no rows.
    """
    texts = docs.where(F.isnotnull("doc_id")).select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text"),
    )
    signatures = materialize(_compute_signatures(texts, config), "signatures")
    first_doc = F.min(F.struct("doc_id", "weight", "signature")).alias("first")
    distinct = signatures.groupBy("digest").agg(first_doc, F.count("*").alias("copies"))
    distinct = materialize(
        distinct.select("digest", "copies", "first.*"), "distinct-texts"
    )
    canonical_ids = distinct.where("copies > 1").select(
        "digest", F.col("doc_id").alias("original")
    )
    duplicate_edges = skew_join(
        signatures.select("digest", "doc_id"), canonical_ids, ["digest"]
    ).drop("digest")

    candidates = _with_texts(_find_lsh_candidates(distinct, config), texts)
    batches = candidates.select(
        F.col("pack").alias("tile"), F.explode(F.array("doc_id", "leader"))
    )
    components = connected_components(_compute_exact_links(batches, candidates, config))
    cross_edges = _compute_exact_links(
        _assign_unresolved_tiles(candidates, components, config), candidates, config
    )
    clusters = connected_components(
        components.union(cross_edges).union(duplicate_edges)
    )

    class_id = F.coalesce("component", "doc_id")
    return (
        signatures.select("doc_id")
        .distinct()
        .join(clusters.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "doc_id",
            class_id.alias("class_id"),
            (class_id == F.col("doc_id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row for the smallest ``doc_id`` in each cluster, preserving all columns."""
    canonical_ids = cluster_near_duplicates(docs, config).where("kept").select("doc_id")
    return deduplicate_by_key(
        docs.join(canonical_ids, "doc_id", "left_semi"), "doc_id", "text"
    )


def _binomial_lower_bound(trials: int, p: float) -> int:
    """Return the largest ``k`` with ``P(X < k)`` below ``_MISS_CHANCE``, for binomial ``X``."""
    pmf = [math.comb(trials, n) * p**n * (1 - p) ** (trials - n) for n in range(trials)]
    return int(np.searchsorted(np.cumsum(pmf), _MISS_CHANCE))


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute signatures, keeping 16 bits per value so that a band of four is a 64-bit key."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                shingles = build_shingles(batch["text"][rows], config.shingle_words)
                signatures = compute_dart_signatures(*count_bag_items(shingles)).astype(
                    "<u2"
                )
                yield (
                    batch[rows]
                    .drop_columns("text")
                    .append_column("weight", pa.array(shingles.counts))
                    .append_column(
                        "signature", pa.array([row.tobytes() for row in signatures])
                    )
                )

    with_digest = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    return with_digest.mapInArrow(
        hash_batches, "doc_id long, digest binary, weight long, signature binary"
    )


def _find_lsh_candidates(signatures: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return texts that share enough LSH buckets with others, with their ``leader`` and ``pack``.

    The band index is encoded in the low bits of each bucket key.
    """
    band_bytes = 2 * config.band_rows
    band = F.explode(F.sequence(F.lit(0), F.lit(config.bands - 1)))
    band_hash = F.xxhash64(
        F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    bucket = band_hash - F.pmod(band_hash, F.lit(SIGNATURE_LENGTH)) + F.col("band")
    doc_buckets = signatures.withColumn("band", band).select(
        "doc_id", bucket.alias("bucket")
    )
    shared_buckets = (
        doc_buckets.groupBy("bucket")
        .agg(F.min("doc_id").alias("leader"), F.count("*").alias("n"))
        .where("n > 1")
    )
    # Favor large buckets so that a big cluster's outliers are not split into many tiny batches.
    bucket_weight = F.floor(F.log2("n"))
    candidates = (
        skew_join(doc_buckets, materialize(shared_buckets, "buckets"), ["bucket"])
        .repartition("doc_id")
        .groupBy("doc_id", "leader")
        .agg(
            F.collect_set("bucket").alias("buckets"), F.sum(bucket_weight).alias("pull")
        )
        .groupBy("doc_id")
        .agg(
            F.flatten(F.collect_list("buckets")).alias("buckets"),
            F.min_by("leader", F.struct(-F.col("pull"), "leader")).alias("leader"),
        )
        .where(F.size("buckets") >= config.least_shared_bands)
        .join(signatures.select("doc_id", "weight", "signature"), "doc_id")
    )
    load = F.sum(F.greatest("weight", F.lit(_LEAST_TEXT_LOAD)))
    salt = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("load") / _PACK_SHINGLES))
    return with_group_totals(
        materialize(candidates, "crowded"), "leader", load=load
    ).select(
        "doc_id",
        "buckets",
        "signature",
        "leader",
        F.xxhash64("leader", salt).alias("pack"),
    )


def _with_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Join candidates to their texts.

    If there are few enough candidate ids, a broadcast semi join avoids shuffling the other texts.
    """
    ids = candidates.select("doc_id")
    if ids.count() <= _MOST_BROADCAST_IDS:
        texts = texts.join(F.broadcast(ids), "doc_id", "left_semi")
    return materialize(candidates.join(texts, "doc_id").distinct(), "candidates")


def _compute_exact_links(
    assignments: DataFrame, candidates: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return a spanning forest of verified matches per tile, given ``(tile, doc_id)`` rows."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        shingles = build_shingles(tile["text"].combine_chunks(), config.shingle_words)
        forest = UnionFind(len(ids))
        forest.link(
            *np.nonzero(pairwise_weighted_jaccard(shingles) >= config.threshold)
        )
        return pa.table({"doc_id": ids, "root": ids[forest.roots]})

    assignments = materialize(assignments.toDF("tile", "doc_id").distinct(), "tiles")
    tile_texts = skew_join(
        assignments, candidates.select("doc_id", "text"), ["doc_id"], "left"
    )
    return tile_texts.groupBy("tile").applyInArrow(
        verify_tile, "doc_id long, root long"
    )


def _assign_unresolved_tiles(
    candidates: DataFrame, components: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Assign tiles to similar texts that share a bucket but differ in both component and batch."""
    members = candidates.join(
        components, F.col("doc_id") == F.col("node"), "left"
    ).select(
        "doc_id",
        "pack",
        "signature",
        F.coalesce("component", "doc_id").alias("group"),
        F.explode("buckets").alias("bucket"),
    )
    unresolved_buckets = (
        members.groupBy("bucket", "group")
        .agg(
            F.count("*").alias("n"),
            F.min("pack").alias("low"),
            F.max("pack").alias("high"),
        )
        .groupBy("bucket")
        .agg(
            F.max(F.struct("n", "group"))["group"].alias("largest"),
            F.ceil(F.max("n") / _CELL_SIDE).alias("major_lanes"),
            F.ceil((F.sum("n") - F.max("n")) / _CELL_SIDE).alias("minor_lanes"),
            (F.min("low") != F.max("high")).alias("spans_packs"),
        )
        .where("spans_packs AND minor_lanes > 0")
    )
    n_minor = F.col("minor_lanes")
    n_major = F.col("major_lanes")
    salt = F.col("lane")
    in_largest = F.col("group") == F.col("largest")
    row_hash = F.xxhash64("doc_id", "bucket")
    row_salt = F.when(in_largest, n_minor + F.pmod(row_hash, n_major)).otherwise(
        F.pmod(row_hash, n_minor)
    )
    paired_salts = F.sequence(
        F.lit(0), F.when(in_largest, n_minor).otherwise(n_minor + n_major) - 1
    )

    def filter_cell(cell: pa.Table) -> pa.Table:
        return _find_cell_candidates(cell, config.band_rows, min_agreement)

    min_agreement = config.least_agreement
    return (
        skew_join(members, materialize(unresolved_buckets, "open-buckets"), ["bucket"])
        .withColumn("lane", row_salt)
        .select(*members.columns, "lane", F.explode(paired_salts).alias("met"))
        .groupBy("bucket", F.least(salt, "met"), F.greatest(salt, "met"))
        .applyInArrow(filter_cell, "doc_id long, tiles array<long>")
        .groupBy("doc_id")
        .agg(F.array_distinct(F.flatten(F.collect_set("tiles"))).alias("tiles"))
        .select(F.explode("tiles"), "doc_id")
    )


def _find_cell_candidates(
    cell: pa.Table, band_rows: int, min_agreement: int
) -> pa.Table:
    """Find the candidate pairs in a cell and return the tiles each text must be verified in.

    Compares signatures across the cell's two salt values (``lane``), or among all rows if there is
    only one. Each pair is handled only in the first band it shares.
    """
    ids, batch_ids, components, salts = (
        cell[c].to_numpy() for c in ("doc_id", "pack", "group", "lane")
    )
    signatures = np.frombuffer(b"".join(cell["signature"].to_pylist()), "<u2")
    signatures = signatures.reshape(-1, SIGNATURE_LENGTH)
    left = np.flatnonzero(salts == salts.min())
    right = np.flatnonzero(salts == salts.max())
    agreement = np.zeros((len(left), len(right)), np.uint8)
    # One byte per signature value is enough here: a false positive only costs an exact check.
    for hash_values in signatures.T.astype(np.uint8):
        agreement += (hash_values[left, None] == hash_values[right]).view(np.uint8)
    is_candidate = agreement >= min_agreement
    is_candidate &= (components[left, None] != components[right]) & (
        batch_ids[left, None] != batch_ids[right]
    )
    src, dst = (
        side[rows] for side, rows in zip((left, right), np.nonzero(is_candidate))
    )

    for band in range(cell["bucket"][0].as_py() % SIGNATURE_LENGTH):
        keys = reduce(
            combine, signatures.T[band * band_rows :][:band_rows].astype(np.uint64)
        )
        band_differs = keys[src] != keys[dst]
        src, dst = src[band_differs], dst[band_differs]

    unique_batches, batch_indexes = np.unique(batch_ids, return_inverse=True)
    needs_tile = np.zeros((len(ids), len(unique_batches)), bool)
    needs_tile[src, batch_indexes[dst]] = needs_tile[dst, batch_indexes[src]] = True
    doc_rows, other_batch = np.nonzero(needs_tile)
    tiles = pa.ListArray.from_arrays(
        lengths_to_offsets(needs_tile.sum(1)),
        batch_ids[doc_rows] ^ unique_batches[other_batch],
    )
    return pa.table({"doc_id": ids, "tiles": tiles}).filter(needs_tile.any(axis=1))
