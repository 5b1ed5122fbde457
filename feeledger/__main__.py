"""Entry point for ``python -m feeledger`` and for ``spark-submit``."""

import sys

from feeledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
