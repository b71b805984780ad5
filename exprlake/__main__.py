"""CLI entry point for ``python -m exprlake`` and ``spark-submit``."""

import sys

from exprlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
