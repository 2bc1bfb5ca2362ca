"""``python -m tallydiff.llm QUERY TABLES_DIR OUTPUT`` runs one corpus query."""

import argparse
from collections.abc import Sequence

from tallydiff.llm import queries
from tallydiff.session import build_session

_QUERIES = (
    queries.quality_rules,
    queries.quality_grades,
    queries.language_model_scores,
    queries.near_duplicates,
    queries.embedding_duplicates,
    queries.url_verdicts,
    queries.license_report,
    queries.secret_report,
    queries.source_mix,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result as Parquet."""
    parser = argparse.ArgumentParser(
        "tallydiff.llm", description="Prepare a corpus for training."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="QUERY")
    for query in _QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=query.__doc__)
        subparser.add_argument("tables_dir", help="folder of the standard tables")
        subparser.add_argument("output", help="new folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"tallydiff {args.name}")
    args.query(spark, args.tables_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
