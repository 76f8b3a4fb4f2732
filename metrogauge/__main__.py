"""Entry point for ``python -m metrogauge`` and ``spark-submit``."""

import sys

from metrogauge.cli import main

if __name__ == "__main__":
    sys.exit(main())
