import sys

from bankaudit.cli import main

sys.exit(main())
