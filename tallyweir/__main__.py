"""CLI entry point for ``python -m tallyweir`` and ``spark-submit``."""

from tallyweir.cli import main

if __name__ == "__main__":
    main()
