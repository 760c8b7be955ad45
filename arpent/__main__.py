"""Entry point for ``python -m arpent`` and for spark-submit."""

import sys

from arpent.cli import main

if __name__ == "__main__":
    sys.exit(main())
