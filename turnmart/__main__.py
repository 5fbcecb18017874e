"""Command-line entry point; see ``python -m turnmart --help``."""

import sys

from turnmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
