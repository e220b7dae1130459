"""CLI entry point: ``python -m hoopmart --help``."""

from hoopmart.cli import main

main()
