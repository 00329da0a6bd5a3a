"""Customer reports with one row per user, or per user and validity period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import to_money
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.functions.times import parse_date
from tallyhouse.models.staging import stage_user_columns
from tallyhouse.models.users import (
    current_subscriptions,
    drop_null_user_ids,
    signups,
    aggregate_user_spend,
)
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.running import following, with_running_aggregates
from tallyhouse.operators.selection import first_by, min_per_key, sort_newest_first
from tallyhouse.operators.sets import count_rows_per_key, stack
from tallyhouse.operators.temporal import build_validity_periods
from tallyhouse.schemas import LOAD_TIMESTAMP_COLUMN
from tallyhouse.session import materialize
from tallyhouse.sources.raw import loaded_at, read_raw, read_raw_tables

ADDRESS_COLUMNS = ("street_address", "city", "zip_code", "state", "country")


def link_first_card_and_subscription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first card id and first subscription id for each user who has either."""
    tables = read_raw_tables(spark, data_dir, ["credit_card", "subscription"])
    combined = stack(
        {
            table: df.select("user_id", "id", LOAD_TIMESTAMP_COLUMN)
            for table, df in tables.items()
        }
    )
    first_ids = [
        first_by("id", [LOAD_TIMESTAMP_COLUMN], F.col("table_name") == table).alias(
            f"{table}_id"
        )
        for table in tables
    ]
    return drop_null_user_ids(combined).groupBy("user_id").agg(*first_ids)


def newest_users_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank and sort all staged users by load time, newest first; ties share a position."""
    columns = ["user_id", "username", "dt_timestamp"]
    users = materialize(stage_user_columns(read_raw(spark, data_dir, "user"), columns))
    timestamp_counts = (
        users.groupBy("dt_timestamp")
        .count()
        .withColumn("undated", F.isnull("dt_timestamp"))
    )
    running_counts = with_running_aggregates(
        timestamp_counts,
        [],
        ["undated", "dt_timestamp"],
        ahead=following(F.sum, "count"),
    )
    positions = running_counts.select(
        "dt_timestamp", (zero_if_null("ahead") + 1).alias("position")
    )
    ranked = salted_join(users, positions, "dt_timestamp", nulls_match=True)
    return sort_newest_first(
        ranked.select("position", *columns), "dt_timestamp", "user_id"
    )


def user_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user: current subscription, payment instruments and lifetime value."""

    def read_distinct_per_user(table: str, column: str) -> DataFrame:
        return (
            read_raw(spark, data_dir, table)
            .select("user_id", column)
            .dropna()
            .distinct()
        )

    instruments = {
        "cards": read_distinct_per_user("credit_card", "credit_card_number"),
        "bank_accounts": read_distinct_per_user("bank", "iban"),
    }
    # Every input has one row per user and is partitioned by user, so the joins add no shuffle.
    return (
        signups(read_raw(spark, data_dir, "user"))
        .join(
            current_subscriptions(read_raw(spark, data_dir, "subscription")),
            "user_id",
            "left",
        )
        .join(count_rows_per_key(instruments, "user_id"), "user_id", "left")
        .join(
            aggregate_user_spend(read_raw(spark, data_dir, "subscription_details")),
            "user_id",
            "left",
        )
        .select(
            "user_id",
            "first_seen",
            "plan",
            "status",
            *[
                zero_if_null(column).alias(column)
                for column in (*instruments, "purchases")
            ],
            "units",
            to_money(F.col("net_cents")).alias("net_revenue"),
            "avg_rating",
        )
    )


def expiring_card_exposure(
    spark: SparkSession,
    data_dir: str,
    report_date: date = date(2025, 4, 1),
    months_ahead: int = 3,
) -> DataFrame:
    """List active card payers whose cards have all expired or soon will, with their net revenue."""
    active_card_payers = current_subscriptions(
        read_raw(spark, data_dir, "subscription"), "payment_method"
    ).filter((F.col("status") == "Active") & (F.col("payment_method") == "Credit Card"))
    expiring_cards = (
        read_raw(spark, data_dir, "credit_card")
        .groupBy("user_id")
        .agg(F.max(parse_date(F.col("credit_card_expiry_date"))).alias("last_expiry"))
        .filter(F.col("last_expiry") < F.add_months(F.lit(report_date), months_ahead))
    )
    return (
        active_card_payers.join(expiring_cards, "user_id")
        .join(
            aggregate_user_spend(read_raw(spark, data_dir, "subscription_details")),
            "user_id",
            "left",
        )
        .select(
            "user_id",
            "plan",
            "last_expiry",
            (F.col("last_expiry") < F.lit(report_date)).alias("expired"),
            to_money(F.col("net_cents")).alias("net_revenue"),
        )
    )


def user_address_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build contiguous address validity periods (SCD Type 2) from each user's profile versions."""
    versions = read_raw(spark, data_dir, "user").withColumn("at", loaded_at("user"))
    valid_versions = versions.dropna(subset=["user_id", "at"])
    addresses = min_per_key(valid_versions, ["user_id", "at"], ADDRESS_COLUMNS)
    return build_validity_periods(addresses, "user_id", "at", ADDRESS_COLUMNS)
