"""PageRank on the word co-occurrence graph, where edges connect adjacent words."""

from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydiff.operators.counting import explode_word_pairs
from tallydiff.plans.groups import with_group_totals
from tallydiff.plans.sizing import choose_partition_count
from tallydiff.plans.workspace import materialize, materialize_with_metrics

DAMPING = 0.85
_BASE_SCORE = 1 - DAMPING
# Adjacency lists are split into chunks of about 2048 neighbours.
_NUM_CHUNKS_EXPR = "ceil(degree / 2048)"
_ITERATIONS_PER_CHECK = 3


def rank_by_centrality(lines: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Compute the ``degree`` and PageRank ``score`` of each word that has a neighbour.

    Scores average 1. Iteration stops once the residuals guarantee that every score is within the
    relative ``tolerance`` of the exact solution. Scores are checkpointed at each convergence check,
    so losing an executor costs only a few iterations.
    """
    if not 1e-9 <= tolerance < 1:
        raise ValueError("tolerance must be at least 1e-9 and below 1")
    is_first_chunk = F.col("piece") == 0
    adjacency, metrics = materialize_with_metrics(
        _build_adjacency_lists(lines),
        "word-graph",
        mean_degree=F.avg(F.when(is_first_chunk, F.col("degree"))),
    )
    # On an undirected graph, scores are roughly proportional to degree.
    initial_score = _BASE_SCORE + DAMPING * F.col("degree") / (
        metrics["mean_degree"] or 1.0
    )
    state = adjacency.where(is_first_chunk).select(
        "word",
        "degree",
        *(initial_score.alias(name) for name in ("previous", "score", "target")),
    )
    # Partition the graph once so that each iteration shuffles only the scores.
    graph = (
        adjacency.selectExpr(
            "word", "piece", "array_prepend(neighbours, word) AS recipients"
        )
        .repartition(choose_partition_count(adjacency), "word", "piece")
        .persist()
    )
    try:
        for weights in batched(_chebyshev_weights(), _ITERATIONS_PER_CHECK):
            for weight in weights:
                state = _pagerank_step(graph, state, weight)
            state, converged = _checkpoint_and_check_convergence(state, tolerance)
            if converged:
                break
    finally:
        graph.unpersist()
    return state.select("word", "degree", F.col("target").alias("score"))


def _build_adjacency_lists(lines: DataFrame) -> DataFrame:
    """Return ``word``, ``degree``, ``piece`` and ``neighbours``, chunking long adjacency lists."""
    first = F.col("first_word")
    second = F.col("second_word")
    edges = (
        explode_word_pairs(lines)
        .where(first != second)
        .select(
            F.least(first, second).alias("low"), F.greatest(first, second).alias("high")
        )
        .distinct()
    )
    both_directions = F.stack(F.lit(2), "low", "high", "high", "low").alias(
        "word", "neighbour"
    )
    directed_edges = materialize(edges, "word-edges").select(both_directions)
    return (
        with_group_totals(directed_edges, "word", degree=F.count("*"))
        .groupBy(
            "word",
            "degree",
            F.pmod(F.xxhash64("neighbour"), F.expr(_NUM_CHUNKS_EXPR)).alias("piece"),
        )
        .agg(F.collect_list("neighbour").alias("neighbours"))
    )


def _pagerank_step(graph: DataFrame, state: DataFrame, weight: float) -> DataFrame:
    """Update each ``score`` towards ``target``, the right-hand side of its PageRank equation.

    Each word sends its contribution to its neighbours and its own state to itself, so a single
    aggregation produces the next state.
    """
    updated = state.selectExpr(
        "word",
        "degree",
        "score AS previous",
        f"previous + {weight!r}D * (target - previous) AS score",
        f"explode(sequence(0, {_NUM_CHUNKS_EXPR} - 1)) AS piece",
    )
    state_cols = ("degree", "previous", "score")
    contribution_sum = "sum(score / degree) FILTER (WHERE pos > 0)"
    return (
        graph.join(updated.hint("shuffle_hash"), ["word", "piece"])
        .selectExpr(*state_cols, "posexplode(recipients) AS (pos, word)")
        .groupBy("word")
        .agg(
            *(
                F.expr(f"max({name}) FILTER (WHERE pos = 0) AS {name}")
                for name in state_cols
            ),
            F.expr(f"{_BASE_SCORE}D + {DAMPING}D * {contribution_sum} AS target"),
        )
    )


def _checkpoint_and_check_convergence(
    state: DataFrame, tolerance: float
) -> tuple[DataFrame, bool]:
    """Return the checkpointed state and whether its targets are within ``tolerance``.

    If every residual is at most (1 - DAMPING) * (a + b * degree), then every error is at most
    a * exact score + b * degree. Here a is half the tolerance and b is computed from the residuals.
    """
    a = tolerance / 2
    residual = F.abs(F.col("target") - F.col("score")) / _BASE_SCORE
    checkpointed, metrics = materialize_with_metrics(
        state,
        "word-scores",
        b=F.max(F.greatest(residual - a, F.lit(0.0)) / F.col("degree")),
        least_share=F.min(F.col("score") / F.col("degree")),
    )
    b = metrics["b"]
    return checkpointed, not b or b * (1 + tolerance) <= a * metrics["least_share"]


def _chebyshev_weights() -> Iterator[float]:
    """Yield Chebyshev weights that improve the worst-case convergence factor from 0.85 to 0.56."""
    # The first step only evaluates the initial scores; the second has no prior update for momentum.
    yield from (1.0, 1.0)
    weight = 2.0
    while True:
        weight = 1 / (1 - DAMPING**2 * weight / 4)
        yield weight
