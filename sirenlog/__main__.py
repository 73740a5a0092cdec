"""CLI entry point for `python -m sirenlog` and `spark-submit`."""

import sys

from sirenlog.cli import main

sys.exit(main())
