"""Run a job with ``python -m ledgerwatch`` or by passing this file to ``spark-submit``."""

from ledgerwatch.cli import main

if __name__ == "__main__":
    main()
