"""Argument parsing, command dispatch and result output."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from celltide.cli.commands import COMMANDS, Outcome
from celltide.cli.context import PATH_SETTINGS, Context
from celltide.errors import CelltideError

_log = logging.getLogger("celltide")


def build_parser() -> ArgumentParser:
    """Build the argument parser. All subcommands share the path and output options."""
    common_parser = ArgumentParser(add_help=False)
    path_group = common_parser.add_argument_group("paths")
    path_group.add_argument(
        "--config", metavar="FILE", help="JSON object with any of the paths below"
    )
    for name, help_text in PATH_SETTINGS.items():
        path_group.add_argument(f"--{name}", metavar="PATH", help=help_text)
    output_group = common_parser.add_argument_group("session and output")
    output_group.add_argument(
        "--master", help="Spark master, where spark-submit does not set one"
    )
    output_group.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="N",
        help="rows to print (default: %(default)s)",
    )
    output_group.add_argument(
        "--output",
        metavar="PATH",
        help="new folder to write the whole result to instead",
    )
    output_group.add_argument(
        "--format",
        default="parquet",
        choices=["parquet", "json", "csv"],
        help="format of --output",
    )

    parser = ArgumentParser(
        prog="celltide",
        description="Hourly analytics for the cells of a mobile network.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=command.run.__doc__,
            description=command.run.__doc__,
            parents=[common_parser],
        )
        for flag, spec in command.options.items():
            subparser.add_argument(flag, **spec)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 0 on success, 1 on any failure."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        _output_result(COMMANDS[options.command].run(Context(options)), options)
    except Exception as error:
        _log.error(
            "%s failed: %s",
            options.command,
            error,
            exc_info=not isinstance(error, CelltideError),
        )
        return 1
    return 0


def _output_result(result: Outcome, options: Namespace) -> None:
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame) and options.output:
        result.write.save(options.output, options.format, header=True, escape='"')
    elif isinstance(result, DataFrame):
        result.show(options.show, truncate=False)
    elif result is not None:
        print(json.dumps(result, indent=2, default=str))
