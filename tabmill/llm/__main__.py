"""CLI entry point for the corpus jobs. Run ``python -m tabmill.llm --help`` to list them."""

from tabmill.cli import main
from tabmill.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
