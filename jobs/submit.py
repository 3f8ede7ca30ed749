"""Entry point for ``spark-submit``. It takes the same arguments as ``python -m tripstrata``."""

import sys

from tripstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
