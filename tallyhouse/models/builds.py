"""Jobs that rebuild a single warehouse table directly from the raw layer in ``data_dir``.

Each job overwrites its table in ``warehouse`` (a scratch warehouse by default) and returns the
saved table. :mod:`tallyhouse.plans.refresh` rebuilds all sixteen together.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models import marts, star
from tallyhouse.models.staging import (
    PII_COLUMNS,
    STAGING_MODELS,
    stage_user_columns,
    user_load_times,
)
from tallyhouse.models.users import current_subscriptions
from tallyhouse.sources.raw import (
    read_for_staging,
    read_raw,
    read_raw_tables,
    read_tables_for_staging,
)
from tallyhouse.sources.warehouse import FINANCE, INTERMEDIATE, STAGING, Warehouse


def stg_bank(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage bank accounts, with integer account and routing numbers."""
    return _save_table(
        _read_and_stage(spark, data_dir, "bank", strict), "stg_bank", STAGING, warehouse
    )


def stg_credit_card(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage credit cards with their warehouse column names."""
    df = _read_and_stage(spark, data_dir, "credit_card", strict)
    return _save_table(df, "stg_credit_card", STAGING, warehouse)


def stg_stripe(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage payment-provider registrations, with integer security codes."""
    return _save_table(
        _read_and_stage(spark, data_dir, "stripe", strict),
        "stg_stripe",
        STAGING,
        warehouse,
    )


def stg_subscription(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage subscriptions with their warehouse column names."""
    df = _read_and_stage(spark, data_dir, "subscription", strict)
    return _save_table(df, "stg_subscription", STAGING, warehouse)


def stg_subscription_details(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage purchases, with numeric amounts, quantities and ratings."""
    df = _read_and_stage(spark, data_dir, "subscription_details", strict)
    return _save_table(df, "stg_subscription_details", STAGING, warehouse)


def stg_user(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage each user's latest profile."""
    return _save_table(
        _read_and_stage(spark, data_dir, "user", strict), "stg_user", STAGING, warehouse
    )


def int_bank(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the bank account dimension."""
    df = star.without_owner(_read_and_stage(spark, data_dir, "bank", strict))
    return _save_table(df, "int_bank", INTERMEDIATE, warehouse)


def int_credit_card(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the credit card dimension."""
    df = star.without_owner(_read_and_stage(spark, data_dir, "credit_card", strict))
    return _save_table(df, "int_credit_card", INTERMEDIATE, warehouse)


def int_stripe(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the payment-provider dimension."""
    df = star.without_owner(_read_and_stage(spark, data_dir, "stripe", strict))
    return _save_table(df, "int_stripe", INTERMEDIATE, warehouse)


def int_subscription(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the subscription dimension."""
    df = star.without_owner(_read_and_stage(spark, data_dir, "subscription", strict))
    return _save_table(df, "int_subscription", INTERMEDIATE, warehouse)


def int_user(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the user dimension from each user's latest profile."""
    users = stage_user_columns(read_for_staging(spark, data_dir, "user"), PII_COLUMNS)
    return _save_table(star.user_dimension(users), "int_user", INTERMEDIATE, warehouse)


def int_address(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the address dimension, with a hashed surrogate key, from each user's latest profile."""
    df = star.address_dimension(_read_and_stage(spark, data_dir, "user", strict))
    return _save_table(df, "int_address", INTERMEDIATE, warehouse)


def int_date(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the date dimension from the load times of the latest profiles."""
    users = user_load_times(read_for_staging(spark, data_dir, "user"))
    return _save_table(star.date_dimension(users), "int_date", INTERMEDIATE, warehouse)


def int_transactions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the fact table: purchases with their dimension keys and net revenue."""
    facts = star.transaction_facts(
        *star.stage_fact_inputs(read_tables_for_staging(spark, data_dir))
    )
    return _save_table(facts, "int_transactions", INTERMEDIATE, warehouse)


def top_subscription_plan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of net revenue per plan. It includes every plan and is not sorted."""
    totals = marts.plan_totals(read_raw_tables(spark, data_dir, marts.MART_SOURCES))
    return _save_table(
        marts.revenue_mart(totals), "top_subscription_plan", FINANCE, warehouse
    )


def avg_discount_amount_by_plan(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the mart of average discount per plan."""
    totals = marts.plan_totals(read_raw_tables(spark, data_dir, marts.MART_SOURCES))
    return _save_table(
        marts.discount_mart(totals), "avg_discount_amount_by_plan", FINANCE, warehouse
    )


def current_subscription(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    layer: str | None = None,
) -> DataFrame:
    """Save each user's current plan and status to ``layer``, or to the default layer."""
    df = current_subscriptions(read_raw(spark, data_dir, "subscription"))
    return _save_table(df, "current_subscription", layer, warehouse)


def _read_and_stage(
    spark: SparkSession, data_dir: str, table: str, strict: bool
) -> DataFrame:
    return STAGING_MODELS[table](read_for_staging(spark, data_dir, table), strict)


def _save_table(
    df: DataFrame, name: str, layer: str | None, warehouse: Warehouse | None
) -> DataFrame:
    return (warehouse or Warehouse.scratch(df.sparkSession)).save(df, name, layer)
