"""Entry point for `python -m clickmill` and spark-submit."""

import sys

from clickmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
