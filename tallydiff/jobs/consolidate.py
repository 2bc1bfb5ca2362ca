"""Consolidate wide-form and long-form records into a single snapshot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydiff.functions.metrics import FIELDS, KEY
from tallydiff.jobs.ingest import ingest_records
from tallydiff.operators.long_form import validate_entries
from tallydiff.sources.quarantine import write_with_quarantine
from tallydiff.sources.tables import write_table


def consolidate_snapshot(
    records: DataFrame, entries: DataFrame, output_path: str
) -> DataFrame:
    """Write and return the latest complete record per app, with its ``form`` and ``source_id``.

    Timestamp ties are broken by preferring wide records, then the highest id. ``n_records`` counts
    the app's distinct messages, and ``disputed`` flags whether they differ in any field.

    ``<output_path>/wide`` and ``<output_path>/long`` hold the parsed and quarantined messages.
    ``<output_path>/apps`` holds the result, and ``<output_path>/json_lines`` holds its five record
    fields as input for a comparison.
    """
    wide_df = ingest_records(
        records.select("record_id", "received_at", "body"), f"{output_path}/wide"
    )
    validated = validate_entries(entries, keep=["received_at"], complete=True)
    long_df = write_with_quarantine(validated, f"{output_path}/long")
    messages = _tag_with_source(wide_df, "wide", "record_id").union(
        _tag_with_source(long_df, "long", "entry_id")
    )

    values = F.struct(*(name for name in FIELDS if name != KEY))
    precedence = ["received_at", F.col("form") == "wide", "source_id"]
    apps = (
        messages.distinct()
        .groupBy(KEY)
        .agg(
            F.max(F.struct(*precedence, "form", values.alias("values"))).alias(
                "latest"
            ),
            F.count("*").alias("n_records"),
            (F.min(values) != F.max(values)).alias("disputed"),
        )
        .select(
            KEY,
            "latest.values.*",
            "latest.form",
            "latest.source_id",
            "n_records",
            "disputed",
        )
    )
    stored = write_table(apps, f"{output_path}/apps")
    stored.select(*FIELDS).write.json(f"{output_path}/json_lines")
    return stored


def _tag_with_source(df: DataFrame, form: str, id_column: str) -> DataFrame:
    source_id = F.col(id_column).alias("source_id")
    return df.select(F.lit(form).alias("form"), source_id, "received_at", *FIELDS)
