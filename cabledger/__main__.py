"""Entry point for ``python -m cabledger`` and for ``spark-submit``."""

import sys

from cabledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
