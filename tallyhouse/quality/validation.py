"""Run the declared checks and report violating rows, failure counts or pass/fail results."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models import star
from tallyhouse.models.marts import PAYMENT_INSTRUMENT_TABLES, fan_out_factor
from tallyhouse.models.staging import STAGING_MODELS, user_load_times
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.sets import union_all, count_rows_per_key
from tallyhouse.quality.checks import (
    ROW_COPIES,
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
    count_failures,
)
from tallyhouse.quality.declared import MODEL_CHECKS, SOURCE_CHECKS, STAR_KEYS
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.raw import read_raw_tables
from tallyhouse.sources.warehouse import INTERMEDIATE, QUALITY, Warehouse

CHECK_RESULTS = "check_results"


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw rows that lack a required key, once per missing key."""
    return _find_violations(spark, data_dir, NotNull, lambda check: ["id", "user_id"])


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate key values in the raw tables, with their row counts."""
    return _find_violations(
        spark, data_dir, Unique, lambda check: [_as_value("value"), "n"]
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values outside the accepted lists, with their row counts."""
    return _find_violations(
        spark, data_dir, AcceptedValues, lambda check: ["value", "n"]
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw rows that reference a user, card or subscription that does not exist."""
    return _find_violations(
        spark,
        data_dir,
        Relationship,
        lambda check: ["id", "user_id", _as_value(check.column)],
    )


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures of the 29 checks on the raw tables."""
    return count_failures(
        _with_raw_prefix(read_raw_tables(spark, data_dir)), SOURCE_CHECKS
    )


def model_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failures that the 16 key checks would find if the star schema were built now.

    Each purchase is weighted by its fan-out factor to avoid building the fact table.
    """
    raw = read_raw_tables(spark, data_dir)
    fan_out_tables = {
        table: raw[table] for table in ("subscription", *PAYMENT_INSTRUMENT_TABLES)
    }
    purchases = raw["subscription_details"].select(
        F.col("id").alias("transaction_id"), "user_id"
    )
    with_counts = salted_join(
        purchases, count_rows_per_key(fan_out_tables, "user_id"), "user_id", "left"
    )
    load_times = user_load_times(raw["user"])
    tables = {
        **{
            f"int_{table}": STAGING_MODELS[table](df)
            for table, df in fan_out_tables.items()
        },
        "int_address": star.address_dimension(STAGING_MODELS["user"](raw["user"])),
        "int_date": star.date_dimension(load_times),
        "int_user": load_times,
        "int_transactions": with_counts.withColumn(
            ROW_COPIES, fan_out_factor(list(fan_out_tables))
        ),
    }
    return count_failures(tables, MODEL_CHECKS)


def evaluate_checks(
    raw: Mapping[str, DataFrame], star_schema: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row for each of the 45 checks, with its ``layer`` and whether it ``passed``."""
    failures = count_failures(
        {**_with_raw_prefix(raw), **star_schema}, SOURCE_CHECKS + MODEL_CHECKS
    )
    layer = F.when(F.col("table_name").isin(*STAR_KEYS), INTERMEDIATE).otherwise("raw")
    return failures.select(
        layer.alias("layer"), "*", (F.col("failures") == 0).alias("passed")
    )


def run_checks(raw: Mapping[str, DataFrame], warehouse: Warehouse) -> DataFrame:
    """Validate the source tables and the stored star schema, and save the results."""
    star_schema = {table: warehouse.table(table, INTERMEDIATE) for table in STAR_KEYS}
    return warehouse.save(evaluate_checks(raw, star_schema), CHECK_RESULTS, QUALITY)


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Aggregate the results of :func:`evaluate_checks` to one row per table."""
    return outcomes.groupBy("layer", "table_name").agg(
        F.count("*").alias("checks"),
        F.count_if(~F.col("passed")).alias("failed_checks"),
        F.sum("failures").alias("failures"),
        F.bool_and("passed").alias("passed"),
    )


def _find_violations(
    spark: SparkSession,
    data_dir: str,
    check_type: type[Check],
    get_columns: Callable[[Check], Sequence[Column | str]],
) -> DataFrame:
    tables = _with_raw_prefix(read_raw_tables(spark, data_dir))

    def get_labelled_violations(check: Check) -> DataFrame:
        labels = [
            F.lit(check.table).alias("table_name"),
            F.lit(check.column).alias("column_name"),
        ]
        pruned = tables[check.table].select(
            *dict.fromkeys(["id", "user_id", check.column])
        )
        return check.violations(tables | {check.table: pruned}).select(
            *labels, *get_columns(check)
        )

    checks = [check for check in SOURCE_CHECKS if isinstance(check, check_type)]
    return union_all(run_in_parallel(spark, get_labelled_violations, checks).values())


def _as_value(column: str) -> Column:
    return F.col(column).cast("string").alias("value")


def _with_raw_prefix(raw: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    return {f"raw_{table}": df for table, df in raw.items()}
