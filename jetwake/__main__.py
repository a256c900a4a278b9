"""CLI entry point for ``python -m jetwake`` and ``spark-submit``."""

from jetwake.cli import main

if __name__ == "__main__":
    main()
