"""Entry point for ``python -m driftwell`` and ``spark-submit``."""

import sys

from driftwell.cli import main

if __name__ == "__main__":
    sys.exit(main())
