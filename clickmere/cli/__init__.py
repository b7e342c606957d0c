"""Command-line interface: ``python -m clickmere <command> --help``.

Each command is a function that runs jobs against the tables of one lakehouse. Its parameters
become CLI arguments, and any DataFrame it returns is printed.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from clickmere.cli import answers, events, knowledge, scoring, tables
from clickmere.errors import ClickmereError
from clickmere.lakehouse import Lakehouse
from clickmere.plans.catalog import named_queries
from clickmere.session import build_session

COMMANDS = [
    command
    for module in (tables, events, scoring, knowledge, answers)
    for command in module.COMMANDS
]


def _instant(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


_OPTIONS = {
    "lake": {"help": "root folder of the lakehouse"},
    "data": {
        "help": "folder of the input tables; for a query also the root of a lakehouse"
    },
    "documents": {"help": "folder tree of Markdown files"},
    "output": {"help": "Parquet folder to create"},
    "keep": {
        "help": "lakehouse in which the query keeps its tables, logs, models and index"
    },
    "run_time": {
        "type": _instant,
        "default": "now",
        "help": "ISO 8601, in UTC if without zone",
    },
    "interval": {"help": 'time between micro-batches, such as "1 minute"'},
    "first_run": {"type": _instant, "help": "time of the earliest run to add"},
    "runs": {"type": int, "help": "number of runs to add"},
    "training_end": {
        "type": _instant,
        "help": "time of the first event not to learn from",
    },
    "version": {"type": int},
    "newest_by": {"help": "column to sort by, greatest first"},
    "dimensions": {"type": int, "help": "length of the model's embeddings"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command function.

    Parameters not listed in ``_OPTIONS`` become positional arguments.
    """
    parser = argparse.ArgumentParser(prog="clickmere")
    parser.add_argument(
        "--rows", type=int, default=20, help="rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.").set_defaults(
        command=None
    )
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        description = command.__doc__
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=command)
        for parameter in inspect.signature(command).parameters.values():
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, logging cluster usage for scheduled commands (those with a ``run_time``)."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    num_rows = args.pop("rows")
    if command is None:
        for name, query in named_queries().items():
            print(f"{name}: {query.__doc__}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clickmere").setLevel(logging.INFO)
    spark = build_session()
    start_time = datetime.now(UTC)
    target = Lakehouse(spark, args.pop("lake")) if "lake" in args else spark
    try:
        result = command(target, **args)
    except ClickmereError as error:
        raise SystemExit(str(error)) from error
    if result is not None:
        result.show(num_rows, truncate=False)
    if "run_time" in args:
        target.log_usage(
            command.__name__, start_time, f"run time {args['run_time'].isoformat()}"
        )


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    if parameter.name in _OPTIONS:
        option = dict(_OPTIONS[parameter.name])
        if parameter.default is not parameter.empty:
            option["default"] = parameter.default
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(flag, required="default" not in option, **option)
    elif parameter.name != "spark":
        parser.add_argument(parameter.name)
