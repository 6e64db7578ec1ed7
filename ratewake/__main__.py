"""CLI entry point for ``python -m ratewake`` and ``spark-submit``."""

from ratewake.cli import main

if __name__ == "__main__":
    main()
