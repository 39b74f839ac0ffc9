"""Entry point for `python -m trendstar` and spark-submit."""

import sys

from trendstar.cli import main

if __name__ == "__main__":
    sys.exit(main())
