"""Command-line entry point for text processing jobs: ``python -m tarnworks.llm <job> --help``."""

import sys

from tarnworks.cli import main
from tarnworks.llm.commands import jobs

if __name__ == "__main__":
    sys.exit(main(jobs=jobs))
