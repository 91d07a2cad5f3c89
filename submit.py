"""Entry point for ``spark-submit``. Accepts the same arguments as ``python -m rollbook``."""

import sys

from rollbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
