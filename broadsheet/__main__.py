"""CLI entry point for ``python -m broadsheet`` and ``spark-submit``."""

import sys

from broadsheet.cli import main

if __name__ == "__main__":
    sys.exit(main())
