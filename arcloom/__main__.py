"""CLI entry point. Run ``python -m arcloom`` or pass this file to spark-submit."""

import sys

from arcloom.cli import main

sys.exit(main())
