"""CLI entry point for ``python -m gainsmith`` and ``spark-submit``."""

from gainsmith.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
