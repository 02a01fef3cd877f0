import sys

from portledger.cli import main

sys.exit(main())
