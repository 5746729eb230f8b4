"""Entry point for ``python -m gradehouse`` and for ``spark-submit``."""

import sys

from gradehouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
