"""CLI entry point. Run with ``python -m starloom``, or pass this file to ``spark-submit``."""

import sys

from starloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
