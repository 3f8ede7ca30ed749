import sys

from tripstrata.llm.commands import main

sys.exit(main())
