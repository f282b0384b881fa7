"""CLI entry point for ``python -m tabmill`` and ``spark-submit``."""

from tabmill.cli import main

if __name__ == "__main__":
    main()
