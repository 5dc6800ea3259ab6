"""Entry point for `python -m celltide` and `spark-submit`."""

import sys

from celltide.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
