"""Standalone queries for the scans, joins, unions and row selections in the warehouse build."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.models.staging import stage_subscription, user_load_times
from tallyhouse.models.star import (
    date_dimension,
    stage_fact_inputs,
    transaction_facts,
    without_owner,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.selection import (
    get_latest_rows,
    sort_newest_first,
    with_first_match,
)
from tallyhouse.operators.sets import distinct_keys, stack
from tallyhouse.schemas import LOAD_TIMESTAMP_COLUMN
from tallyhouse.sources.raw import loaded_at, read_raw, read_raw_tables

_PRODUCT_TABLES = ("credit_card", "subscription")


def source_rows(
    spark: SparkSession, data_dir: str, table: str = "subscription"
) -> DataFrame:
    """Read a source table with its declared schema, as the build does."""
    return read_raw(spark, data_dir, table)


def facts_with_subscriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the fact table to the subscription dimension, giving the rows the marts aggregate."""
    raw_tables = read_raw_tables(spark, data_dir)
    dimension_df = without_owner(stage_subscription(raw_tables["subscription"]))
    return skew_join(
        transaction_facts(*stage_fact_inputs(raw_tables)),
        dimension_df,
        "subscription_id",
    )


def user_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ``id`` and ``user_id`` columns of the card and subscription tables."""
    tables = read_raw_tables(spark, data_dir, _PRODUCT_TABLES)
    return stack(
        {f"raw_{name}": df.select("id", "user_id") for name, df in tables.items()}
    )


def product_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users who have a card or a subscription."""
    return distinct_keys(
        read_raw_tables(spark, data_dir, _PRODUCT_TABLES).values(), "user_id"
    )


def first_bank_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user in :func:`product_users` with their first bank account id, or null."""
    accounts_df = read_raw(spark, data_dir, "bank").withColumnRenamed("id", "bank_id")
    return with_first_match(
        product_users(spark, data_dir),
        accounts_df,
        "user_id",
        "bank_id",
        [LOAD_TIMESTAMP_COLUMN],
    )


def latest_profile_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids from each user's latest profile row, which are dropped in staging."""
    id_cols = ["user_id", "id", "credit_card_id", "subscription_id"]
    versions_df = read_raw(spark, data_dir, "user").select(
        *id_cols, loaded_at("user").alias("loaded_at")
    )
    return get_latest_rows(versions_df, ["user_id"], "loaded_at")


def distinct_load_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct load timestamps that populate the date dimension."""
    return (
        user_load_times(read_raw(spark, data_dir, "user"))
        .select("dt_timestamp")
        .distinct()
    )


def dates_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension sorted by timestamp descending, nulls first."""
    dates_df = date_dimension(user_load_times(read_raw(spark, data_dir, "user")))
    return sort_newest_first(dates_df, "dt_timestamp")
