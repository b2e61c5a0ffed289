"""CLI entry point. Run `python -m wattline` or pass this file to `spark-submit`."""

from wattline.cli import main

main()
