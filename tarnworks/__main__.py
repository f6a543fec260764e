"""Entry point for ``python -m tarnworks`` and ``spark-submit``."""

import sys

from tarnworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
