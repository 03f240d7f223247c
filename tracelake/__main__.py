"""Entry point for `python -m tracelake` and for spark-submit."""

import sys

from tracelake.cli import main

if __name__ == "__main__":
    sys.exit(main())
