"""Command-line interface: one subcommand per query or job, with its parameters as options."""

import argparse
import inspect
import os
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.catalog import catalog
from tallyhouse.operators.sets import count_rows_per_table
from tallyhouse.plans.compaction import compact_table
from tallyhouse.plans.landing import load_landed
from tallyhouse.plans.operational import replicate
from tallyhouse.plans.publish import PUBLICATIONS, publish
from tallyhouse.quality.validation import run_checks, summarize_outcomes
from tallyhouse.session import start_session
from tallyhouse.sources.database import Database
from tallyhouse.sources.raw import read_raw_tables, read_tables_for_staging
from tallyhouse.sources.warehouse import ENVIRONMENTS, Warehouse

SECRET_ENV_VAR = "TALLYHOUSE_MASKING_SECRET"
MAX_DISPLAY_ROWS = 50

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def load_database(
    spark: SparkSession, data_dir: str, mode: str = "append"
) -> DataFrame:
    """Load the six raw tables from a directory into the operational database as one batch."""
    batch = read_raw_tables(spark, data_dir)
    Database.from_environment(spark).write(batch, mode)
    return count_rows_per_table(batch)


def replicate_database(
    spark: SparkSession, raw_dir: str, url: str | None = None
) -> DataFrame:
    """Replicate the operational database to a raw layer; fail if a copy differs from its source."""
    return replicate(Database.from_environment(spark, url), raw_dir)


def check_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Run the 45 data quality checks on the stored tables; fail if any check fails."""
    return summarize_outcomes(
        run_checks(read_tables_for_staging(spark, data_dir), warehouse)
    )


def publish_environment(
    spark: SparkSession, data_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Publish the finance marts to one environment."""
    raw_tables = read_raw_tables(spark, data_dir)
    return count_rows_per_table(
        publish(raw_tables, warehouse, *PUBLICATIONS[warehouse.env])
    )


# These commands exit with status 1 if any result row matches the condition.
_FAILURE_CONDITIONS = {
    "check_warehouse": "NOT passed",
    "validate_warehouse": "NOT passed",
    "replicate_database": "differing_rows > 0",
}
_PRODUCTION_COMMANDS = ("daily_warehouse_run",)


def get_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return all CLI commands, keyed by name."""
    load_commands = (load_landed, load_database, replicate_database, compact_table)
    extra_commands = (*load_commands, check_warehouse, publish_environment)
    return {function.__name__: function for function in extra_commands} | catalog()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, show or write its result, and return the exit status."""
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    name = options.pop("command")
    output_path = options.pop("output")
    function = get_commands()[name]
    if "secret" in inspect.signature(function).parameters:
        # A CLI option would expose the secret in process listings and shell history.
        options["secret"] = os.environ.get(SECRET_ENV_VAR)
        if not options["secret"]:
            parser.error(f"set {SECRET_ENV_VAR}")

    spark = start_session(f"tallyhouse {name}")
    if "warehouse" in options:
        root = options["warehouse"]
        env = options.pop("env")
        prefix = options.pop("prefix")
        options["warehouse"] = (
            Warehouse(spark, root, env, prefix)
            if root
            else Warehouse.scratch(spark, env)
        )

    result_df = function(spark, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=40)
    return int(
        name in _FAILURE_CONDITIONS
        and not result_df.filter(_FAILURE_CONDITIONS[name]).isEmpty()
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in get_commands().items():
        description = inspect.getdoc(function)
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_option(
                subparser, parameter, "prod" if name in _PRODUCTION_COMMANDS else "dev"
            )
        subparser.add_argument(
            "--output", help="new folder for the whole result, as Parquet"
        )
    return parser


def _add_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter, env: str
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    required = parameter.default is parameter.empty
    param_type, *_ = typing.get_args(parameter.annotation) or [parameter.annotation]
    if param_type is Warehouse:
        parser.add_argument(
            flag, required=required, help="root folder of the warehouse"
        )
        parser.add_argument(
            "--env", choices=ENVIRONMENTS, default=env, help=f"default: {env}"
        )
        parser.add_argument(
            "--prefix", default="", help="start of every namespace's name"
        )
    elif param_type is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.name != "secret":
        default = None if required else parameter.default
        help_text = None if default is None else f"default: {default}"
        converter = _PARSERS.get(param_type, param_type)
        parser.add_argument(
            flag, type=converter, required=required, default=default, help=help_text
        )
