"""CLI entry point for ``python -m keyload`` and spark-submit."""

import sys

from keyload.cli import main

if __name__ == "__main__":
    sys.exit(main())
