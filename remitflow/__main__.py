"""CLI entry point for `python -m remitflow` and `spark-submit`."""

import sys

from remitflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
