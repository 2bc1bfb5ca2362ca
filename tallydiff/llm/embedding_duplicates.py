"""Near-duplicate embedding detection by exact, tiled cosine similarity with principal-axis pruning.

Unit vectors are sorted along the first principal axis and split into equal-sized tiles, so dense
clusters do not cause skew. Two tiles are compared only if they are close enough on that axis.
Within a tile pair, dot products are accumulated over the leading axes first. The contribution of
the remaining axes is bounded by the product of the suffix norms, and a vector is pruned as soon as
none of its pairs can reach the threshold. The few remaining candidates are verified in double
precision.

Pruning causes no false negatives. It is more effective the more variance the leading axes explain;
for isotropic vectors the number of tile pairs is quadratic in the row count.
"""

import math
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallydiff.llm.components import UnionFind, connected_components
from tallydiff.llm.documents import deduplicate_by_key
from tallydiff.plans.joins import skew_join
from tallydiff.plans.ordered import with_running_sums
from tallydiff.plans.workspace import materialize

# The upper bound is checked where the leading axes explain these fractions of the variance.
_CHECKPOINT_FRACTIONS = (0.5, 0.75)
# Bounds are computed in single precision and relaxed by far more than its rounding error.
_ROUNDING_TOLERANCE = 1e-3
_ROWS_PER_BATCH = 256


class Basis(NamedTuple):
    """Principal axes as columns, by decreasing variance, and the axis counts at which to prune."""

    axes: np.ndarray
    checkpoints: list[int]


def find_embedding_components(
    embeddings: DataFrame, threshold: float = 0.9, tile_size: int = 4096
) -> DataFrame:
    """Cluster rows of ``vec_id`` and ``embedding`` whose cosine similarity is at least ``threshold``.

    Returns ``vec_id``, ``n_links`` (the number of other vectors matched directly), ``component_id``
    (the smallest id in the connected component) and ``kept`` (whether the row has that id). Tasks
    emit counts and spanning forests rather than pairs, and exact duplicates are compared only once.

    A vector that is null, empty or zero, or contains a null or non-finite value, matches nothing.
    Vectors of different lengths never match. Rows with a null id are dropped, duplicate ids keep
    the greatest vector, and other columns are ignored. Empty input returns no rows.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine threshold lies between -1 and 1")
    cleaned = embeddings.select(
        F.col("vec_id").cast("long"), _valid_vector_or_null("embedding").alias("vector")
    )
    vectors = materialize(deduplicate_by_key(cleaned, "vec_id", "vector"), "vectors")
    distinct_vectors = materialize(
        vectors.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("original"), F.count("*").alias("copies")),
        "distinct-vectors",
    )
    bases = compute_principal_bases(distinct_vectors.select("vector"))

    def compare_pair(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair, bases, threshold)

    tile_pairs = _assign_tile_pairs(
        distinct_vectors, bases, threshold, tile_size
    ).groupBy("length", "lower", "upper")
    matches = materialize(
        tile_pairs.applyInArrow(compare_pair, "original long, root long, n long"),
        "links",
    )
    components = connected_components(matches.select("original", "root"))
    matched_vectors = (
        distinct_vectors.select("original", (F.col("copies") - 1).alias("n"))
        .where("n > 0")
        .unionByName(matches.drop("root"))
        .groupBy("original")
        .agg(F.sum("n").alias("n_links"))
        .join(components.withColumnRenamed("node", "original"), "original", "left")
        .join(distinct_vectors, "original")
    )
    component_id = F.coalesce("component", "original", "vec_id")
    return skew_join(
        vectors, materialize(matched_vectors, "linked"), ["vector"], "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def compute_principal_bases(vectors: DataFrame) -> dict[int, Basis]:
    """Compute the eigenvectors of the unit vectors' second-moment matrix for each vector length.

    The moments are not centred, because the transform must be a rotation to preserve dot products.
    """

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments_by_length = {}
        for batch in batches:
            for length, _, unit_vectors in _iter_unit_vectors_by_length(batch[0]):
                moments_by_length[length] = (
                    moments_by_length.get(length, 0) + unit_vectors.T @ unit_vectors
                )
        for length, moments in moments_by_length.items():
            cells = np.arange(moments.size)
            columns = [np.full(moments.size, length), cells, moments.ravel()]
            yield pa.record_batch(columns, ["length", "cell", "moment"])

    total_moments = (
        vectors.mapInArrow(
            compute_partial_moments, "length long, cell long, moment double"
        )
        .groupBy("length", "cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    bases = {}
    for length in total_moments["length"].unique().to_pylist():
        moments = total_moments.filter(pc.field("length") == length)[
            "moment"
        ].to_numpy()
        variances, axes = np.linalg.eigh(moments.reshape(length, length))
        explained_variance = np.cumsum(variances[::-1]) / variances.sum()
        checkpoints = np.unique(
            np.searchsorted(explained_variance, _CHECKPOINT_FRACTIONS) + 1
        )
        bases[length] = Basis(axes[:, ::-1].copy(), checkpoints.tolist())
    return bases


def find_candidate_rows(
    left: np.ndarray, right: np.ndarray, checkpoints: list[int], threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each side's indices of rotated unit vectors with a pair that may reach ``threshold``."""
    rows = np.arange(len(left))
    columns = np.arange(len(right))
    partial_dots = np.float32(0)
    for start, stop in zip([0, *checkpoints], checkpoints):
        left_vectors, right_vectors = left[rows], right[columns]
        partial_dots = (
            partial_dots + left_vectors[:, start:stop] @ right_vectors[:, start:stop].T
        )
        upper_bound = np.outer(
            *(
                np.linalg.norm(side[:, stop:], axis=1)
                for side in (left_vectors, right_vectors)
            )
        )
        upper_bound += partial_dots
        is_candidate = upper_bound >= threshold - _ROUNDING_TOLERANCE
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        partial_dots = partial_dots[row_mask][:, column_mask]
    return rows, columns


def _valid_vector_or_null(column_name: str) -> Column:
    vector = F.col(column_name).cast("array<double>")
    all_finite = F.forall(vector, lambda x: F.isnotnull(x) & (F.abs(x) < math.inf))
    return F.when(all_finite & F.exists(vector, lambda x: x != 0), vector)


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors, each scaled exactly by a power of two to keep squares in range."""
    values = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(values).max(axis=1, keepdims=True))
    return np.ldexp(values, -exponents)


def _iter_unit_vectors_by_length(
    vectors: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths).tolist():
        row_mask = lengths == length
        values = _to_scaled_matrix(vectors.filter(row_mask))
        yield length, row_mask, values / np.linalg.norm(values, axis=1, keepdims=True)


def _assign_tile_pairs(
    distinct_vectors: DataFrame,
    bases: Mapping[int, Basis],
    threshold: float,
    tile_size: int,
) -> DataFrame:
    """Assign each vector a ``tile`` and replicate it for every tile pair it belongs to."""

    @F.arrow_udf("double")
    def project_on_first_axis(vectors: pa.Array) -> pa.Array:
        coordinates = np.zeros(len(vectors))
        for length, row_mask, unit_vectors in _iter_unit_vectors_by_length(vectors):
            coordinates[row_mask] = unit_vectors @ bases[length].axes[:, 0]
        return pa.array(coordinates)

    projected = distinct_vectors.withColumns(
        {"length": F.size("vector"), "at": project_on_first_axis("vector")}
    )
    ranked = with_running_sums(projected, ["length", "at", "original"], rank=F.lit(1))
    tiled = materialize(
        ranked.withColumn("tile", F.ceil(F.col("rank") / tile_size)), "tiles"
    )

    # Upper bound on the distance between matching unit vectors along any axis.
    max_distance = math.sqrt(2 - 2 * threshold + _ROUNDING_TOLERANCE)
    range_window = (
        Window.partitionBy("length")
        .orderBy(F.floor(F.col("at") / max_distance * 1024))
        .rangeBetween(-1025, 1025)
    )
    candidate_ranges = (
        tiled.groupBy("length", "tile")
        .agg(F.explode(F.array(F.min("at"), F.max("at"))).alias("at"))
        .withColumns(
            {
                "first": F.min("tile").over(range_window),
                "last": F.max("tile").over(range_window),
            }
        )
        .groupBy("length", "tile")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
    )
    return (
        tiled.join(candidate_ranges, ["length", "tile"])
        .withColumn("partner", F.explode(F.sequence("first", "last")))
        .withColumns(
            {
                "lower": F.least("tile", "partner"),
                "upper": F.greatest("tile", "partner"),
            }
        )
        .select("length", "lower", "upper", "tile", "original", "copies", "vector")
    )


def _compare_tiles(
    tile_pair: pa.Table, bases: Mapping[int, Basis], threshold: float
) -> pa.Table:
    """Return the local root and match count of each vector matched across two tiles or within one."""
    tile_pair = tile_pair.sort_by("original")
    ids, copies, tiles = (
        tile_pair[name].to_numpy() for name in ("original", "copies", "tile")
    )
    vectors = _to_scaled_matrix(tile_pair["vector"])
    norms = np.linalg.norm(vectors, axis=1)
    basis = bases[vectors.shape[1]]
    rotated = (vectors / norms[:, None] @ basis.axes).astype(np.float32)
    lower_rows = np.flatnonzero(tiles == tiles.min())
    upper_rows = np.flatnonzero(tiles == tiles.max())
    is_same_tile = len(lower_rows) == len(ids)

    union_find = UnionFind(len(ids))
    match_counts = np.zeros(len(ids), np.int64)
    for start in range(0, len(lower_rows), _ROWS_PER_BATCH):
        left = lower_rows[start : start + _ROWS_PER_BATCH]
        right = upper_rows[start * is_same_tile :]
        rows, columns = find_candidate_rows(
            rotated[left], rotated[right], basis.checkpoints, threshold
        )
        left, right = left[rows], right[columns]
        is_match = (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )
        if is_same_tile:
            is_match &= left[:, None] < right
        match_counts[left] += is_match @ copies[right]
        match_counts[right] += copies[left] @ is_match
        rows, columns = np.nonzero(is_match)
        union_find.link(left[rows], right[columns])
    return pa.table(
        {"original": ids, "root": ids[union_find.roots], "n": match_counts}
    ).filter(match_counts > 0)
