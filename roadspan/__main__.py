"""CLI entry point for ``python -m roadspan`` and ``spark-submit``."""

from roadspan.cli import main

if __name__ == "__main__":
    main()
