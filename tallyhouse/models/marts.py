"""Finance marts and the base aggregates shared by all reports on the fact table.

The marts join each fact to every subscription row with the same subscription id, regardless of
user. Ids are not unique and facts already fan out, so the join has more rows than there are
purchases. It is never materialized: purchases are pre-aggregated, then scaled by the join fan-out.
"""

from collections.abc import Mapping, Sequence
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import cents, net_cents
from tallyhouse.models.staging import stage_subscription
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.sets import count_rows_per_key

PAYMENT_INSTRUMENT_TABLES = ("credit_card", "stripe", "bank")
MART_SOURCES = ("subscription_details", "subscription", *PAYMENT_INSTRUMENT_TABLES)

# Additive measures of a totals table. All but the first are doubles to avoid overflow.
MEASURES = (
    "facts",
    "net_cents",
    "discount_cents",
    "discounts",
    "rating_sum",
    "ratings",
)


def purchase_totals(purchases: DataFrame, *keys: str) -> DataFrame:
    """Aggregate purchases or facts into measures, grouped by ``keys``."""
    return purchases.groupBy(*keys).agg(
        F.count("*").alias("facts"),
        F.sum(net_cents()).alias("net_cents"),
        F.sum(cents(F.col("discount_amount"))).alias("discount_cents"),
        F.count("discount_amount").cast("double").alias("discounts"),
        F.sum(F.col("rating").cast("double")).alias("rating_sum"),
        F.count("rating").cast("double").alias("ratings"),
    )


def sum_measures() -> list[Column]:
    """Return the aggregate expressions that roll totals up to a coarser grain."""
    return [F.sum(name).alias(name) for name in MEASURES]


def fan_out_factor(count_columns: Sequence[str], data_type: str = "bigint") -> Column:
    """Return the rows that left joins produce per input row, given each table's match count."""
    first, *rest = [
        F.greatest(name, F.lit(1)).cast(data_type) for name in count_columns
    ]
    return prod(rest, start=first)


def scale_by_fan_out(totals: DataFrame, count_columns: Sequence[str]) -> DataFrame:
    """Multiply every measure by the :func:`fan_out_factor` of ``count_columns``."""
    bigint_factor = fan_out_factor(count_columns)
    double_factor = fan_out_factor(count_columns, "double")
    measures = {
        name: F.col(name) * (bigint_factor if name == "facts" else double_factor)
        for name in MEASURES
    }
    return totals.withColumns(measures).drop(*count_columns)


def count_payment_instruments(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per user in the payment tables, which fan out facts but do not set their plan."""
    return count_rows_per_key(
        {table: raw[table] for table in PAYMENT_INSTRUMENT_TABLES}, "user_id"
    )


def fact_totals(
    raw: Mapping[str, DataFrame], per_user: DataFrame | None = None
) -> DataFrame:
    """Return ``user_id``, ``subscription_id`` and fact totals for each subscription row of a buyer.

    If given, ``per_user`` must have at most one row per user; its columns are added to the result.
    """
    buyers = purchase_totals(raw["subscription_details"], "user_id")
    buyers = scale_by_fan_out(
        buyers.join(count_payment_instruments(raw), "user_id", "left"),
        PAYMENT_INSTRUMENT_TABLES,
    )
    if per_user is not None:
        buyers = buyers.join(per_user, "user_id", "left")
    subscriptions = stage_subscription(raw["subscription"]).select(
        "user_id", "subscription_id"
    )
    return salted_join(subscriptions, buyers, "user_id")


def aggregate_plan_totals(
    totals: DataFrame, subscriptions: DataFrame, *group_keys: str
) -> DataFrame:
    """Roll up fact totals by plan and ``group_keys``, scaled by the ``subscription_id`` fan-out."""
    totals_by_id = totals.groupBy("subscription_id", *group_keys).agg(*sum_measures())
    plan_counts = subscriptions.groupBy("subscription_id", "plan").count()
    scaled = scale_by_fan_out(
        totals_by_id.join(plan_counts, "subscription_id"), ["count"]
    )
    return scaled.groupBy("plan", *group_keys).agg(*sum_measures())


def plan_totals(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-plan totals from the source tables, including join fan-out."""
    return aggregate_plan_totals(
        fact_totals(raw), stage_subscription(raw["subscription"])
    )


def select_mart_columns(totals: DataFrame) -> DataFrame:
    """Select the columns of the per-plan totals that the two marts need."""
    return totals.select("plan", "net_cents", "discount_cents", "discounts")


def total_net_revenue() -> Column:
    """Return the net revenue expression for a totals table."""
    return (F.col("net_cents") / 100).alias("total_net_revenue")


def avg_discount_amount() -> Column:
    """Return the average discount expression for a totals table."""
    return (F.try_divide("discount_cents", "discounts") / 100).alias(
        "avg_discount_amount"
    )


def revenue_mart(totals: DataFrame) -> DataFrame:
    """Return net revenue per plan, across all subscription statuses."""
    return totals.select("plan", total_net_revenue())


def discount_mart(totals: DataFrame) -> DataFrame:
    """Return the average discount per plan, not weighted by quantity."""
    return totals.select("plan", avg_discount_amount())


MARTS = {
    "top_subscription_plan": revenue_mart,
    "avg_discount_amount_by_plan": discount_mart,
}
