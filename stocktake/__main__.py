"""CLI entry point for ``python -m stocktake`` and ``spark-submit``."""

import sys

from stocktake.cli import main

if __name__ == "__main__":
    sys.exit(main())
