"""Entry point for ``python -m targetrank`` and ``spark-submit``."""

import sys

from targetrank.cli import main

if __name__ == "__main__":
    sys.exit(main())
