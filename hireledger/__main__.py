import sys

from hireledger.cli import main

sys.exit(main())
