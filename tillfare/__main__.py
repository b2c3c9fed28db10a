"""CLI entry point for ``python -m tillfare`` and ``spark-submit``."""

from tillfare.cli import main

if __name__ == "__main__":
    main()
