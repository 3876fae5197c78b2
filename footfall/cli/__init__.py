"""Recency and frequency analytics for web logs. The default command is `metrics`."""

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from footfall.cli import batch, stores, streams
from footfall.cli.options import OPTIONS, UsageError, parse_request
from footfall.request import InvalidRequest
from footfall.sinks.folders import write_table

COMMANDS = {**batch.COMMANDS, **stores.COMMANDS, **streams.COMMANDS}


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command function, using its name and its docstring as help."""
    parser = argparse.ArgumentParser(prog="footfall", description=__doc__)
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for handler, option_names in COMMANDS.items():
        description = inspect.getdoc(handler)
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(run=handler, refuse=subparser.error)
        for option_name in option_names:
            flags, kwargs = OPTIONS[option_name]
            subparser.add_argument(*flags, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command. Exit on an invalid request before starting Spark or reading any data."""
    raw_args = list(sys.argv[1:] if argv is None else argv)
    if raw_args and raw_args[0].startswith("-") and raw_args[0] not in ("-h", "--help"):
        raw_args.insert(0, "metrics")
    args = build_parser().parse_args(raw_args)
    try:
        if "date_ref" in args:
            args.job = parse_request(args)
        result = args.run(
            spark or SparkSession.builder.appName("footfall").getOrCreate(), args
        )
        if getattr(args, "export", None):
            write_table(result.read(), args.export)
    except (InvalidRequest, UsageError) as error:
        args.refuse(str(error))
