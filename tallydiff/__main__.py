"""CLI entry point for ``python -m tallydiff`` and ``spark-submit``."""

from tallydiff.cli import main

if __name__ == "__main__":
    main()
