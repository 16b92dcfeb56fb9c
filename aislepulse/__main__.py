"""CLI entry point for `python -m aislepulse` and `spark-submit`."""

import sys

from aislepulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
