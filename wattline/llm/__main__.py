"""Text CLI entry point. Run `python -m wattline.llm`, or pass this file to `spark-submit`."""

from wattline.llm.commands import main

main()
