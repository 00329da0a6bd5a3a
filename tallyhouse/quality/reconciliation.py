"""Reconciliation audits that compare two sources or calculations of the same data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import to_money
from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.functions.text import split_expiry, format_expiry
from tallyhouse.models.marts import MART_SOURCES, fan_out_factor, plan_totals
from tallyhouse.models.staging import get_latest_profiles, profile_versions, stage_user
from tallyhouse.models.star import address_dimension
from tallyhouse.models.users import current_subscriptions, aggregate_user_spend
from tallyhouse.operators.joins import left_join_all, salted_join
from tallyhouse.operators.sets import diff_rows, count_rows_per_key
from tallyhouse.session import materialize
from tallyhouse.sources.raw import read_deliveries, read_raw, read_raw_tables

_FAN_OUT_TABLES = {
    "subscription_rows": "subscription",
    "card_rows": "credit_card",
    "stripe_rows": "stripe",
    "bank_rows": "bank",
}


def fact_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users whose purchases fan out across multiple subscriptions, cards or accounts."""
    raw = read_raw_tables(spark, data_dir, MART_SOURCES)
    counts = count_rows_per_key(
        {name: raw[t] for name, t in _FAN_OUT_TABLES.items()}, "user_id"
    )
    factors = counts.withColumn("factor", fan_out_factor(list(_FAN_OUT_TABLES)))
    extra_copies = F.col("factor") - 1
    return (
        aggregate_user_spend(raw["subscription_details"])
        .join(factors.filter(extra_copies > 0), "user_id")
        .select(
            "user_id",
            F.col("purchases").alias("detail_rows"),
            *_FAN_OUT_TABLES,
            "factor",
            (F.col("purchases") * extra_copies).alias("surplus_facts"),
            to_money(F.col("net_cents") * extra_copies).alias("surplus_net"),
        )
    )


def mart_inflation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the revenue mart with counting each purchase once, under its user's current plan."""
    raw = read_raw_tables(spark, data_dir, MART_SOURCES)
    reported = plan_totals(raw).select(
        "plan", "facts", F.col("net_cents").alias("reported_cents")
    )
    plans = current_subscriptions(raw["subscription"])
    baseline = aggregate_user_spend(raw["subscription_details"]).join(plans, "user_id")
    combined = reported.unionByName(
        baseline.select("plan", "purchases", "net_cents"), allowMissingColumns=True
    )
    return combined.groupBy("plan").agg(
        zero_if_null(F.sum("facts")).alias("reported_rows"),
        (F.sum("reported_cents") / 100).alias("reported_net"),
        zero_if_null(F.sum("purchases")).alias("single_rows"),
        (F.sum("net_cents") / 100).alias("single_net"),
        F.try_divide(F.sum("reported_cents"), F.sum("net_cents")).alias("inflation"),
    )


def card_expiry_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the payment provider's expiry date with the one on the user's card."""

    def read_with_card_key(table: str, number_column: str) -> DataFrame:
        has_full_key = F.col("user_id").isNotNull() & F.col(number_column).isNotNull()
        card_key = F.when(
            has_full_key, F.struct("user_id", F.col(number_column).alias("number"))
        )
        return read_raw(spark, data_dir, table).withColumn("card", card_key)

    cards = read_with_card_key("credit_card", "credit_card_number").select(
        "card",
        F.col("id").alias("credit_card_id"),
        F.col("credit_card_expiry_date").alias("card_expiry"),
        F.lit(True).alias("has_card"),
    )
    card_year, card_month = split_expiry(F.col("card_expiry"))
    stripe_expiry = format_expiry(F.col("year"), F.col("month"))
    outcome = (
        F.when(F.col("has_card").isNull(), "no_card")
        .when(stripe_expiry == F.col("card_expiry"), "match")
        .otherwise("mismatch")
    )
    return left_join_all(
        read_with_card_key("stripe", "valid_card"), [cards], "card"
    ).select(
        F.col("id").alias("stripe_id"),
        "credit_card_id",
        "user_id",
        card_year.alias("card_year"),
        card_month.alias("card_month"),
        stripe_expiry.alias("stripe_expiry"),
        outcome.alias("outcome"),
    )


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the rows that newly synced profiles add to or remove from the address dimension.

    Only users in the feed are rebuilt, since all other users have the same row before and after.
    """
    feed = read_deliveries(spark, data_dir, "user")
    synced_users = feed.select("user_id").distinct()
    stored = salted_join(
        read_raw(spark, data_dir, "user"),
        synced_users,
        "user_id",
        "left_semi",
        nulls_match=True,
    )
    before = materialize(stage_user(stored))
    after = get_latest_profiles(before.unionByName(profile_versions(feed)))
    expected = address_dimension(before).select(
        "address_id", "street_address", "state", "country"
    )
    return diff_rows(address_dimension(after), expected)
