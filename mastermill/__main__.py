"""CLI entry point for ``python -m mastermill`` and ``spark-submit``."""

from mastermill.cli import main

main()
