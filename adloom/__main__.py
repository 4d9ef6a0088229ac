"""Entry point for ``python -m adloom`` and spark-submit."""

import sys

from adloom.cli import main

sys.exit(main())
