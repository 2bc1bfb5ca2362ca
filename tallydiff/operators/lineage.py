"""Resolve payload lineage from the baselines used in comparison requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydiff.plans.joins import skew_join
from tallydiff.plans.workspace import materialize_with_metrics


def resolve_baseline_lineage(payloads: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ``parent_id``, ``root_id`` and ``depth`` of each payload.

    The parent is the base of the earliest request that compares the payload with another existing
    payload. Root and depth are null if the parent chain reaches a cycle.

    Uses pointer jumping: each iteration links every unresolved payload to its ancestor's ancestor,
    so a chain of length n takes about log2(n) iterations. Depths are contiguous, so once an
    iteration resolves no payload, all remaining chains end in cycles.
    """
    has_parent = F.isnotnull("parent_id")
    lineage = _with_parents(payloads, requests).withColumns(
        {
            "ancestor": F.coalesce("parent_id", "payload_id"),
            "depth": has_parent.cast("bigint"),
            "at_root": ~has_parent,
        }
    )
    previous_unresolved_count = None
    while True:
        lineage, counts = materialize_with_metrics(
            lineage, "chains", open=F.count_if(~F.col("at_root"))
        )
        if counts["open"] in (0, previous_unresolved_count):
            break
        previous_unresolved_count = counts["open"]
        lineage = _jump_pointers(lineage)
    return lineage.select(
        "payload_id",
        "parent_id",
        F.when(F.col("at_root"), F.col("ancestor")).alias("root_id"),
        F.when(F.col("at_root"), F.col("depth")).alias("depth"),
    )


def _with_parents(payloads: DataFrame, requests: DataFrame) -> DataFrame:
    payload_ids = payloads.select("payload_id")
    candidates = requests.where(
        F.col("curr_payload_id") != F.col("base_payload_id")
    ).select(
        F.col("curr_payload_id").alias("payload_id"),
        F.col("base_payload_id").alias("parent_id"),
        "submitted_at",
        "request_id",
    )
    parents = (
        skew_join(candidates, payload_ids.toDF("parent_id"), ["parent_id"])
        .groupBy("payload_id")
        .agg(
            F.min_by("parent_id", F.struct("submitted_at", "request_id")).alias(
                "parent_id"
            )
        )
    )
    return payload_ids.join(parents, "payload_id", "left")


def _jump_pointers(lineage: DataFrame) -> DataFrame:
    ancestor_lookup = lineage.select(
        F.col("payload_id").alias("ancestor"),
        F.struct("ancestor", "depth", "at_root").alias("next"),
    )
    updated = skew_join(
        lineage.where(~F.col("at_root")), ancestor_lookup, ["ancestor"], "left"
    ).select(
        "payload_id",
        "parent_id",
        "next.ancestor",
        (F.col("depth") + F.col("next.depth")).alias("depth"),
        "next.at_root",
    )
    return lineage.where("at_root").unionByName(updated)
