"""CLI entry point for ``python -m tramlake`` and ``spark-submit``."""

from tramlake.cli import main

if __name__ == "__main__":
    main()
