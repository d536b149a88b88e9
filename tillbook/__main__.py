"""Run as ``python -m tillbook``, or pass this file to ``spark-submit``."""

from tillbook.cli import main

main()
