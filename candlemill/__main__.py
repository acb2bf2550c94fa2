"""CLI entry point. Run `python -m candlemill`, or pass this file to spark-submit."""

import sys

from candlemill.cli import main

sys.exit(main())
