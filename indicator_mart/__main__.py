import sys

from indicator_mart.cli import main

sys.exit(main())
