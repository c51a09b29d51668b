"""Entry point for the corpus CLI: ``python -m tickloom.llm`` or ``spark-submit tickloom/llm/__main__.py``."""

import sys

from tickloom.llm.cli import main

sys.exit(main())
