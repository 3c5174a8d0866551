"""CLI entry point, run as ``python -m pedalake`` or as the script passed to ``spark-submit``."""

import sys

from pedalake.cli import main

if __name__ == "__main__":
    sys.exit(main())
