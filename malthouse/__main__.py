"""CLI entry point for ``python -m malthouse`` and ``spark-submit malthouse/__main__.py``."""

import sys

from malthouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
