"""Jobs that compare JSON snapshots and write the results as tables."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydiff.functions.metrics import BASE_PREFIX, FIELDS, KEY
from tallydiff.operators.compare import compare_snapshots
from tallydiff.operators.expressions import apply_formula, apply_where
from tallydiff.operators.records import validate_records
from tallydiff.operators.requests import RequestBatch
from tallydiff.sources.json_files import read_json_lines
from tallydiff.sources.quarantine import write_with_quarantine
from tallydiff.sources.tables import write_table


@dataclass(frozen=True)
class Comparison:
    """Comparison settings: the columns to parse, the join key, and an optional formula and filter.

    The formula is applied first, so the filter can reference the derived column. With ``strict``,
    an invalid record fails the job instead of being quarantined. Like the formula, the filter
    parses fields as non-negative integers, so a comparison with any other value is never true. Set
    ``numeric=False`` to compare raw strings.
    """

    columns: Sequence[str] = FIELDS
    key: str | Sequence[str] = KEY
    prefix: str = BASE_PREFIX
    formula: str | None = None
    where: str | None = None
    strict: bool = False
    numeric: bool = True

    def apply(self, current: DataFrame, base: DataFrame) -> DataFrame:
        """Compare two parsed snapshots."""
        compared = compare_snapshots(current, base, self.key, self.prefix)
        if self.formula is not None:
            compared = apply_formula(compared, self.formula)
        if self.where is not None:
            compared = apply_where(compared, self.where, self.numeric)
        return compared


def compare_json_snapshots(
    spark: SparkSession,
    current: DataFrame | str,
    base: DataFrame | str,
    output_path: str,
    config: Comparison = Comparison(),
) -> DataFrame:
    """Compare two snapshots, each a DataFrame with a ``body`` column or a path to JSON Lines files.

    See :func:`compare_records_by_side` for the output layout.
    """

    def load_with_side(snapshot: DataFrame | str, side: str) -> DataFrame:
        df = read_json_lines(spark, snapshot) if isinstance(snapshot, str) else snapshot
        return df.withColumn("side", F.lit(side))

    records = load_with_side(current, "current").unionByName(
        load_with_side(base, "base"), allowMissingColumns=True
    )
    return compare_records_by_side(records, output_path, config)


def compare_records_by_side(
    records: DataFrame, output_path: str, config: Comparison = Comparison()
) -> DataFrame:
    """Compare the records whose ``side`` is ``current`` with those whose side is ``base``.

    Both sides are parsed in one pass into ``<output_path>/records``, which also holds quarantined
    records. Extra columns, such as the source file, are kept there for lineage. The result is
    written to ``<output_path>/compared`` and returned.
    """
    side, sides = F.col("side"), ["current", "base"]
    snapshot_records = records.where(side.isin(sides))
    validated = validate_records(snapshot_records, config.columns, strict=config.strict)
    # Fail fast on invalid options, before any records are parsed.
    empty_df = validated.where(F.lit(False)).select("record.*")
    config.apply(empty_df, empty_df)

    accepted = write_with_quarantine(validated, f"{output_path}/records")
    current, base = (accepted.where(side == name).select("record.*") for name in sides)
    return write_table(config.apply(current, base), f"{output_path}/compared")


def run_requests(requests: DataFrame, payloads: DataFrame, output_path: str) -> None:
    """Run a batch of comparison requests and write four tables under ``output_path``.

    The tables are ``status``, ``compared``, ``evaluated`` (with each request's formula and filter
    applied) and ``unusable_expressions``.
    """
    batch = RequestBatch(requests, payloads)
    write_table(batch.statuses(), f"{output_path}/status")
    write_table(batch.compared_fields(), f"{output_path}/compared")
    write_table(batch.evaluated_pairs(), f"{output_path}/evaluated")
    write_table(batch.unusable_expressions(), f"{output_path}/unusable_expressions")
