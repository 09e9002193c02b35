import sys

from lurescope.cli import main

sys.exit(main())
