"""Entry point for ``python -m tickloom`` and for ``spark-submit``."""

import sys

from tickloom.cli import main

sys.exit(main())
