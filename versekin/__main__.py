"""Entry point for ``python -m versekin`` and for ``spark-submit``."""

import sys

from versekin.cli import main

if __name__ == "__main__":
    sys.exit(main())
