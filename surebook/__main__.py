"""CLI entry point for ``python -m surebook`` and ``spark-submit``."""

from surebook.cli import main

if __name__ == "__main__":
    main()
