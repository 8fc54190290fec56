"""CLI entry point. Run ``python -m cohortlab``, or pass this file to ``spark-submit``."""

import sys

from cohortlab.cli import main

sys.exit(main())
