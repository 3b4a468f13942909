"""CLI entry point for ``python -m starloom`` and ``spark-submit starloom/__main__.py``."""

import sys

from starloom.cli import main

sys.exit(main())
