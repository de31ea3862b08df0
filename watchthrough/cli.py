"""CLI entry point: ``python -m watchthrough --help``. The commands are implemented in ``commands``."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import fields
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from watchthrough.commands import COMMANDS, INPUTS, PLAY_STREAMS, CommandContext
from watchthrough.params import Params
from watchthrough.schema import TITLE_RULES, SchemaError
from watchthrough.session import build_session
from watchthrough.sources.tables import read_table, with_title_rules
from watchthrough.sources.workspace import working_space

log = logging.getLogger(__name__)

_PATH_ERRORS = (
    "PATH_NOT_FOUND",
    "PATH_ALREADY_EXISTS",
    "UNABLE_TO_INFER_SCHEMA",
    "TABLE_OR_VIEW_NOT_FOUND",
)

# Arguments a command can declare in addition to its input tables and run parameters.
_ARGUMENTS = {
    "--target": {"required": True, "help": "where the result goes"},
    "--table": {"required": True, "help": "a table stored by another command"},
    "--source-table": {
        "required": True,
        "help": "name of the engagement table in the session's catalog",
    },
    "--target-view": {
        "required": True,
        "help": "name under which the rollup is published",
    },
    "--rates": {
        "action": "store_true",
        "help": "also publish the fifteen completion rates",
    },
    "--location": {
        "help": "folder of the stored rollup (default: inside that of the view's database)"
    },
    "--model": {"required": True, "help": "a model stored by train-propensity"},
    "--data": {
        "required": True,
        "help": "folder with each input table as <name>.parquet",
    },
    "--due": {
        "required": True,
        "nargs": "+",
        "type": date.fromisoformat,
        "metavar": "DATE",
        "help": "the run dates",
    },
    "--every": {
        "help": "keep running at this interval, such as '5 minutes' (default: stop when caught up)"
    },
    "job": {"choices": list(PLAY_STREAMS)},
    "name": {"help": "as listed by 'python -m watchthrough.plans'"},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Configure logging and run a command, exiting with a concise error message on invalid input."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("watchthrough").setLevel(logging.INFO)
    try:
        run_command(argv, spark)
    except (
        SchemaError,
        FileNotFoundError,
        FileExistsError,
        AnalysisException,
    ) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() not in _PATH_ERRORS
        ):
            raise
        raise SystemExit(f"watchthrough: error: {error}") from error


def run_command(argv: Sequence[str] | None, spark: SparkSession | None = None) -> None:
    """Run a command. Parameters are validated before Spark starts or any output is written."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    overrides = {
        field.name: getattr(options, field.name)
        for field in fields(Params)
        if field.name in options
    }
    try:
        params = Params(**overrides)
    except (TypeError, ValueError) as error:
        parser.error(str(error))
    spark = spark or build_session()
    if "title_rules" in options:
        params = with_title_rules(
            params, read_table(spark, options.title_rules, TITLE_RULES)
        )
    command = COMMANDS[options.command]
    log.info(
        "starting %s with %s",
        options.command,
        params if command.takes_params else "no parameters",
    )
    with working_space(spark):
        command.action(CommandContext(spark, options, params))
    log.info("finished %s", options.command)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="watchthrough", description="Episode and season completion analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.action.__doc__, description=command.action.__doc__
        )
        for table in command.inputs:
            subparser.add_argument(
                f"--{table.replace('_', '-')}",
                required=True,
                help=INPUTS[table].description,
            )
        for argument in command.arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        if command.takes_params:
            _add_parameters(subparser)
    return parser


def _add_parameters(parser: argparse.ArgumentParser) -> None:
    """Add an option for each ``Params`` field. Omitted options stay unset so the dataclass defaults apply."""
    add_option = parser.add_argument_group(
        "parameters", argument_default=argparse.SUPPRESS
    ).add_argument
    add_option(
        "--run-date", type=date.fromisoformat, help="YYYY-MM-DD (default: today in UTC)"
    )
    add_option(
        "--lookback-days",
        type=int,
        help=f"days of premieres to cover (default: {Params.lookback_days})",
    )
    add_option(
        "--min-threshold-mins",
        type=int,
        help=f"minutes to be engaged (default: {Params.min_threshold_mins})",
    )
    add_option(
        "--finish-pct-threshold",
        type=int,
        help=f"percent to finish (default: {Params.finish_pct_threshold})",
    )
    add_option(
        "--title-platform",
        help=f"platform that names and ranks episodes (default: {Params.title_platform})",
    )
    add_option(
        "--no-binge-cap-titles",
        nargs="*",
        metavar="TITLE",
        help="seasons exempt from the binge cap",
    )
    add_option(
        "--air-date-titles",
        nargs="*",
        metavar="TITLE",
        help="seasons always dated by air date",
    )
    add_option("--title-rules", help="table with further titles for both lists")
