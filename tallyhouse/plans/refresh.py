"""Full refresh of the sixteen warehouse tables."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import marts, star
from tallyhouse.models.staging import STAGING_MODELS
from tallyhouse.operators.sets import create_literal_df
from tallyhouse.plans.run_log import BUILT, FAILED, SKIPPED, RunLog
from tallyhouse.quality.declared import STAR_KEYS
from tallyhouse.quality.validation import (
    CHECK_RESULTS,
    evaluate_checks,
    summarize_outcomes,
)
from tallyhouse.schemas import SOURCE_TABLES
from tallyhouse.session import write_and_count, run_in_parallel
from tallyhouse.sources.raw import read_tables_for_staging
from tallyhouse.sources.warehouse import (
    FINANCE,
    INTERMEDIATE,
    QUALITY,
    STAGING,
    Warehouse,
)

logger = logging.getLogger(__name__)

# The layer for helper tables that exist only as inputs to other tables.
WORKING_LAYER = "working"


class RefreshError(RuntimeError):
    """Raised when some tables fail to build. All tables that do not depend on them were built."""

    def __init__(self, failed: Sequence[str], skipped: Sequence[str]):
        super().__init__(
            f"Failed to build {list(failed)} and therefore skipped {list(skipped)}"
        )
        self.failed, self.skipped = failed, skipped


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``build`` is called with the source or warehouse tables in ``inputs``."""

    name: str
    layer: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]


@dataclass(frozen=True)
class BuildResult:
    """A stored table and its written ``row_count``, which is None if an earlier run wrote it."""

    rows: DataFrame
    row_count: int | None = None


def warehouse_tables(strict: bool = False) -> list[TableSpec]:
    """Return the specs of the sixteen tables and of the plan totals that feed the marts.

    With ``strict``, staging fails on strings that cannot be parsed as numbers.
    """

    def build_plan_totals(*staged: DataFrame) -> DataFrame:
        sources = [df.withColumnRenamed("subscription_id", "id") for df in staged]
        return marts.select_mart_columns(
            marts.plan_totals(dict(zip(marts.MART_SOURCES, sources)))
        )

    def build_mart(name: str, totals: DataFrame, *star_tables: DataFrame) -> DataFrame:
        # ``star_tables`` only enforces build order: a mart need not read the fanned-out fact
        # table, but must not be newer than it.
        return marts.MARTS[name](totals)

    mart_inputs = ("plan_totals", "int_transactions", "int_subscription")
    fact_inputs = tuple(f"stg_{source}" for source in star.FACT_SOURCES)
    return [
        *[
            TableSpec(
                f"stg_{source}", STAGING, (source,), partial(stage, strict=strict)
            )
            for source, stage in STAGING_MODELS.items()
        ],
        *[
            TableSpec(
                f"int_{source}", INTERMEDIATE, (f"stg_{source}",), star.without_owner
            )
            for source in ("bank", "credit_card", "stripe", "subscription")
        ],
        TableSpec("int_user", INTERMEDIATE, ("stg_user",), star.user_dimension),
        TableSpec("int_address", INTERMEDIATE, ("stg_user",), star.address_dimension),
        TableSpec("int_date", INTERMEDIATE, ("stg_user",), star.date_dimension),
        TableSpec(
            "int_transactions", INTERMEDIATE, fact_inputs, star.transaction_facts
        ),
        TableSpec(
            "plan_totals",
            WORKING_LAYER,
            tuple(f"stg_{s}" for s in marts.MART_SOURCES),
            build_plan_totals,
        ),
        *[
            TableSpec(name, FINANCE, mart_inputs, partial(build_mart, name))
            for name in marts.MARTS
        ],
    ]


def check_results_table() -> TableSpec:
    """Return the spec of the check results table, which is built after the star schema."""

    def run_checks(*inputs: DataFrame) -> DataFrame:
        raw_tables = inputs[: len(SOURCE_TABLES)]
        star_tables = inputs[len(SOURCE_TABLES) :]
        return evaluate_checks(
            dict(zip(SOURCE_TABLES, raw_tables)), dict(zip(STAR_KEYS, star_tables))
        )

    return TableSpec(CHECK_RESULTS, QUALITY, (*SOURCE_TABLES, *STAR_KEYS), run_checks)


def build_tables(
    raw_tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    tables: Sequence[TableSpec],
    retries: int = 0,
    log: RunLog | None = None,
) -> dict[str, BuildResult]:
    """Build and save each table as soon as its inputs are ready, and return the results by name.

    If a table still fails after ``retries`` retries, only its downstream tables are skipped; then
    :class:`RefreshError` is raised. Tables that ``log`` records as built are not rebuilt.
    """
    futures = {table.name: Future() for table in tables}

    def build_when_ready(table: TableSpec) -> None:
        try:
            upstream = [
                futures[name] for name in table.inputs if name not in raw_tables
            ]
            if any(future.exception() for future in upstream):
                if log:
                    log.record(table.name, SKIPPED)
                raise _UpstreamFailedError
            inputs = [
                raw_tables[n] if n in raw_tables else futures[n].result().rows
                for n in table.inputs
            ]
            futures[table.name].set_result(
                _build_with_retries(table, inputs, warehouse, retries, log)
            )
        except Exception as error:
            futures[table.name].set_exception(error)

    run_in_parallel(warehouse.spark, build_when_ready, tables)
    errors = {
        name: error for name, future in futures.items() if (error := future.exception())
    }
    failed = [
        name
        for name, error in errors.items()
        if not isinstance(error, _UpstreamFailedError)
    ]
    if failed:
        skipped = [name for name in errors if name not in failed]
        raise RefreshError(failed, skipped) from errors[failed[0]]
    return {name: future.result() for name, future in futures.items()}


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Rebuild all sixteen tables from the raw layer and return their row counts.

    Every table is fully overwritten, so rerunning the job recovers from an interrupted refresh.
    """
    tables = warehouse_tables(strict)
    raw_tables = read_tables_for_staging(spark, data_dir)
    results = build_tables(raw_tables, warehouse or Warehouse.scratch(spark), tables)
    counts = [
        (t.layer, t.name, results[t.name].row_count)
        for t in tables
        if t.layer != WORKING_LAYER
    ]
    return create_literal_df(
        spark, counts, "layer string, table_name string, row_count bigint"
    )


def validate_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the star schema, run all 45 declared checks and summarize the results per table."""
    tables = [
        table for table in warehouse_tables() if table.layer in (STAGING, INTERMEDIATE)
    ]
    raw_tables = read_tables_for_staging(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    results = build_tables(raw_tables, warehouse, [*tables, check_results_table()])
    return summarize_outcomes(results[CHECK_RESULTS].rows)


class _UpstreamFailedError(Exception):
    """Raised when a table is skipped because an upstream table was not built."""


def _build_with_retries(
    table: TableSpec,
    inputs: list[DataFrame],
    warehouse: Warehouse,
    retries: int,
    log: RunLog | None,
) -> BuildResult:
    if log and log.is_built(table.name):
        return BuildResult(warehouse.table(table.name, table.layer))
    for attempt in range(1, retries + 2):
        try:
            table_df = table.build(*inputs)
            result = BuildResult(
                *write_and_count(
                    table_df, lambda df: warehouse.save(df, table.name, table.layer)
                )
            )
            break
        except Exception as error:
            logger.warning(
                "Attempt %d to build %s failed: %s", attempt, table.name, error
            )
            if log:
                log.record(table.name, FAILED, attempt, str(error))
            if attempt > retries:
                raise
    if log:
        log.record(table.name, BUILT, attempt)
    return result
