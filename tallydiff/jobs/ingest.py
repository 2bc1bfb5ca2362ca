"""JSON ingestion and export jobs. Input is parsed once, and rejected records are quarantined.

Ingested tables are partitioned into ``outcome=accepted`` and ``outcome=quarantined``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallydiff.functions.metrics import FIELDS, KEY
from tallydiff.operators.long_form import validate_entries
from tallydiff.operators.payloads import explode_payloads
from tallydiff.operators.records import validate_records, unpack_record
from tallydiff.sources.quarantine import write_with_quarantine
from tallydiff.sources.text_files import write_lines


def ingest_records(
    records: DataFrame,
    output_path: str,
    columns: Sequence[str] = FIELDS,
    strict: bool = False,
) -> DataFrame:
    """Parse each ``body`` into ``columns``, write the table and return the accepted rows.

    With ``strict``, an invalid record fails the job and no rows are committed.
    """
    validated = unpack_record(validate_records(records, columns, strict=strict))
    return write_with_quarantine(validated, output_path).drop("body", "field_name")


def ingest_long_form(
    entries: DataFrame, output_path: str, columns: Sequence[str] = FIELDS
) -> DataFrame:
    """Pivot ``pairs`` into ``columns``, write the table and return the accepted rows."""
    return write_with_quarantine(validate_entries(entries, columns), output_path).drop(
        "pairs"
    )


def ingest_payloads(payloads: DataFrame, output_path: str) -> DataFrame:
    """Explode array payloads and return one row per element.

    ``<output_path>/elements`` holds the elements and rejected payloads.
    ``<output_path>/json_lines`` holds only the elements, one per line, as input for a comparison.
    """
    accepted = write_with_quarantine(
        explode_payloads(payloads), f"{output_path}/elements"
    )
    write_lines(accepted.select("element"), f"{output_path}/json_lines")
    return accepted.drop("payload")


def publish_snapshots(snapshots: DataFrame, output_path: str) -> DataFrame:
    """Write snapshots as JSON Lines partitioned by ``report_date`` and return the stored rows."""
    # Range partitioning limits the dates per task and spreads large dates across many tasks.
    snapshots.repartitionByRange("report_date", KEY).write.partitionBy(
        "report_date"
    ).json(output_path)
    stored = snapshots.sparkSession.read.schema(snapshots.schema).json(
        output_path, mode="FAILFAST"
    )
    return stored.select(snapshots.columns)
