"""CLI entry point for ``python -m wakeline`` and spark-submit."""

import sys

from wakeline.cli import main

sys.exit(main())
