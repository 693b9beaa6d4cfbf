"""CLI entry point. Run with ``python -m wattpanel`` or pass this file to ``spark-submit``."""

from wattpanel.cli import main

if __name__ == "__main__":
    main()
