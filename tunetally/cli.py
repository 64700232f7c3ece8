"""Command-line interface for running jobs."""

import argparse
import json
import logging
from collections.abc import Sequence
from typing import Any

from tunetally.defaults import OPEN_MONTH
from tunetally.functions.dates import as_month
from tunetally.plans.commands import COMMANDS, run_commands
from tunetally.session import build_session
from tunetally.sources.dataset import Dataset


def _parse_option(text: str) -> tuple[str, Any]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    summaries = (
        f"  {name:28}{job.__doc__.splitlines()[0]}" for name, job in COMMANDS.items()
    )
    parser = argparse.ArgumentParser(
        prog="tunetally",
        description="Run back-office jobs in order, each on what the one before left.",
        epilog="commands:\n" + "\n".join(summaries),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "dataset", help="a dataset's folder, or a bare export for a trial run"
    )
    parser.add_argument("commands", nargs="+", metavar="command")
    parser.add_argument(
        "--create-from", metavar="EXPORT", help="first start the dataset on EXPORT"
    )
    parser.add_argument("--month", type=as_month, default=OPEN_MONTH, help="as YYYY-MM")
    parser.add_argument(
        "--set",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an argument for the jobs that take it; VALUE is JSON or plain text",
    )
    parser.add_argument(
        "--output", metavar="FOLDER", help="save whole results instead of showing"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show per result"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested commands and show or save each result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tunetally").setLevel(logging.INFO)
    spark = build_session()
    if args.create_from:
        Dataset.create(spark, args.dataset, args.create_from)
    data = Dataset.open(spark, args.dataset)
    for step in run_commands(data, args.month, args.commands, dict(args.set)):
        if args.output:
            step.save(args.output)
        elif step.result is not None:
            print(step.command)
            step.result.show(args.rows, truncate=False)
