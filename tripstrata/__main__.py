import sys

from tripstrata.cli import main

sys.exit(main())
