"""Command-line entry point: ``python -m vitalake --help``."""

import sys

from vitalake.cli import main

if __name__ == "__main__":
    sys.exit(main())
