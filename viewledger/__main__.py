"""CLI entry point for ``python -m viewledger`` and ``spark-submit``."""

from viewledger.cli import main

if __name__ == "__main__":
    main()
