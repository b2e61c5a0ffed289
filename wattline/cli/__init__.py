"""Command-line interface. Each subcommand is a function whose parameters define its arguments."""

import argparse
import logging
from collections.abc import Sequence

from wattline.cli import serving, streams, tables
from wattline.cli.arguments import add_command
from wattline.session import build_session
from wattline.sources.csv_files import write_csv

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. If it returns a DataFrame, show the first rows or write it all as CSV."""
    parser = argparse.ArgumentParser(
        "wattline", description="Meter telemetry on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one spark-submit chose"
    )
    parser.add_argument(
        "--output", help="folder to overwrite with the whole result as CSV"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in (*tables.COMMANDS, *streams.COMMANDS, *serving.COMMANDS):
        add_command(subparsers, command)

    args = vars(parser.parse_args(argv))
    handler, master, output = (args.pop(name) for name in ("run", "master", "output"))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("wattline").setLevel(logging.INFO)

    result_df = handler(build_session(master), **args)
    if result_df is None:
        return
    if output:
        write_csv(result_df, output)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=False)
