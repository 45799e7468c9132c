"""Entry point for ``python -m liftgate`` and ``spark-submit``."""

import sys

from liftgate.cli import main

if __name__ == "__main__":
    sys.exit(main())
