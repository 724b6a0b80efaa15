"""CLI entry point for `python -m sitetally`; also usable as the `spark-submit` application file."""

from sitetally.cli import main

main()
