"""Per-user views of the source tables that, unlike the fact table, count each purchase once."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import net_cents
from tallyhouse.operators.selection import max_per_key
from tallyhouse.schemas import LOAD_TIMESTAMP_COLUMN
from tallyhouse.sources.raw import loaded_at

# Sort order of each user's rows in ``subscription_timeline``.
TIMELINE_ORDER = ("at", "id", "plan", "status")


def drop_null_user_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null ``user_id``."""
    return df.filter(F.col("user_id").isNotNull())


def current_subscriptions(subscriptions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each user's current ``plan`` and ``status``, plus ``extra_columns`` from that row.

    The current row sorts highest by raw timestamp string, then id, plan and status, nulls lowest.
    """
    order = list(
        dict.fromkeys([LOAD_TIMESTAMP_COLUMN, "id", "plan", "status", *extra_columns])
    )
    current = max_per_key(drop_null_user_ids(subscriptions), ["user_id"], order)
    return current.select("user_id", "plan", "status", *extra_columns)


def current_plans(subscriptions: DataFrame) -> DataFrame:
    """Return each subscriber's current ``plan``."""
    return current_subscriptions(subscriptions).select("user_id", "plan")


def subscription_timeline(subscriptions: DataFrame) -> DataFrame:
    """Return subscription rows with a user id and a valid load timestamp, parsed into ``at``."""
    df = drop_null_user_ids(subscriptions).withColumn("at", loaded_at("subscription"))
    return df.filter(F.col("at").isNotNull()).select("user_id", *TIMELINE_ORDER)


def aggregate_user_spend(purchases: DataFrame) -> DataFrame:
    """Aggregate purchases by ``user_id``, including null.

    ``priced`` counts the purchases with a non-null net revenue.
    """
    return purchases.groupBy("user_id").agg(
        F.count("*").alias("purchases"),
        F.count(net_cents()).alias("priced"),
        F.sum(net_cents()).alias("net_cents"),
        F.sum("quantity").alias("units"),
        F.avg("rating").alias("avg_rating"),
    )


def signups(profiles: DataFrame) -> DataFrame:
    """Return each user's earliest profile load time as ``first_seen``, or null if there is none."""
    first_seen = F.min(loaded_at("user")).alias("first_seen")
    return drop_null_user_ids(profiles).groupBy("user_id").agg(first_seen)
