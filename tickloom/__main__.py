"""CLI entry point: ``python -m tickloom`` or ``spark-submit tickloom/__main__.py``."""

import sys

from tickloom.cli import main

sys.exit(main())
