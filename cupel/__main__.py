"""CLI entry point for `python -m cupel` and `spark-submit`."""

import sys

from cupel.cli import main

sys.exit(main())
