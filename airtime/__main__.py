"""CLI entry point for ``python -m airtime`` and ``spark-submit``."""

from airtime.cli import main

if __name__ == "__main__":
    main()
