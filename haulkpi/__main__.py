"""CLI entry point for ``python -m haulkpi`` and ``spark-submit``."""

import sys

from haulkpi.cli import main

if __name__ == "__main__":
    sys.exit(main())
