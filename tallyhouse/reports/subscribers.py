"""Subscription lifecycle reports.

Reports that need only a user's end-of-day or end-of-month state first deduplicate to one row per
user and period. This bounds window partitions to one row per period, even for very active users.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import net_revenue
from tallyhouse.functions.times import DAY, seconds_between
from tallyhouse.models.users import (
    TIMELINE_ORDER,
    current_subscriptions,
    subscription_timeline,
)
from tallyhouse.operators.running import preceding, with_running_aggregates
from tallyhouse.operators.selection import max_per_key
from tallyhouse.operators.temporal import as_of_join, build_validity_periods
from tallyhouse.sources.raw import read_deliveries, read_raw, read_deduplicated_feed


def plan_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each newly synced purchase to the user's subscription at purchase time.

    ``origin`` is the source of the subscription record: ``feed``, ``raw`` or ``none`` if unmatched.
    """
    attributed_purchases = purchases_with_subscription(
        spark, data_dir, ["plan", "status"]
    )
    return attributed_purchases.fillna({"origin": "none"})


def purchases_with_subscription(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    """As-of join synced purchases to subscriptions, adding ``columns`` and ``origin``."""
    purchases = read_deduplicated_feed(spark, data_dir, "subscription_details").select(
        "record_id", "user_id", "written_at", net_revenue().alias("net_revenue")
    )
    changes = read_deliveries(spark, data_dir, "subscription").withColumn(
        "origin", F.lit("feed")
    )
    extra_columns = [name for name in columns if name not in ("plan", "status")]
    snapshot = current_subscriptions(
        read_raw(spark, data_dir, "subscription"), *extra_columns
    )
    versions = changes.unionByName(snapshot.withColumn("origin", F.lit("raw")), True)
    value_columns = [*columns, "origin"]
    joined = as_of_join(
        purchases, versions, "user_id", "written_at", "record_id", value_columns
    )
    return joined.select(
        *purchases.columns, *[f"version.{name}" for name in value_columns]
    )


def subscription_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build contiguous validity periods (SCD Type 2) of each user's plan and status.

    Unlike the subscription dimension, this table can be joined on user and time without fan-out.
    If a user has multiple rows in the same second, only the last is kept.
    """
    states = max_per_key(
        _read_timeline(spark, data_dir), ["user_id", "at"], TIMELINE_ORDER[1:]
    )
    return build_validity_periods(states, "user_id", "at", ["plan", "status"])


def subscription_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plan or status transitions between each user's consecutive subscription rows."""
    prev_state = preceding(F.max, F.struct(*TIMELINE_ORDER))
    timeline = _read_timeline(spark, data_dir).distinct()
    state_pairs = with_running_aggregates(
        timeline, ["user_id"], TIMELINE_ORDER, previous=prev_state
    )
    has_changed = F.struct("previous.plan", "previous.status") != F.struct(
        "plan", "status"
    )
    elapsed_seconds = F.sum(seconds_between(F.col("previous.at"), F.col("at"))).cast(
        "double"
    )
    return (
        state_pairs.filter(F.col("previous").isNotNull() & has_changed)
        .groupBy(
            F.col("previous.plan").alias("from_plan"),
            F.col("previous.status").alias("from_status"),
            F.col("plan").alias("to_plan"),
            F.col("status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("changes"),
            F.count_distinct("user_id").alias("users"),
            (elapsed_seconds / F.count("*") / DAY).alias("avg_days"),
        )
    )


def daily_active_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each plan's active subscribers at the end of every calendar day.

    Each active period emits +1 on its first day and -1 on the day after its last, so only per-plan
    running totals are exploded into days, never individual users.
    """
    timeline = _read_timeline(spark, data_dir).withColumn("day", F.to_date("at"))
    daily_states = max_per_key(timeline, ["user_id", "day"], TIMELINE_ORDER)
    next_state_day = F.lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    start_event = F.struct("day", F.lit(1).alias("change"))
    end_event = F.struct(F.col("ends").alias("day"), F.lit(-1).alias("change"))
    daily_deltas = (
        daily_states.withColumn("ends", next_state_day)
        .filter(_is_active())
        .select("plan", F.inline(F.array(start_event, end_event)))
        .dropna(subset=["day"])
        .groupBy("plan", "day")
        .agg(F.sum("change").alias("change"))
    )

    plan_window = Window.partitionBy("plan").orderBy("day")
    active_counts = daily_deltas.select(
        "plan",
        "change",
        F.col("day").alias("since"),
        F.date_sub(F.lead("day").over(plan_window), 1).alias("through"),
        F.sum("change").over(plan_window).alias("active_users"),
    ).withColumn("through", F.coalesce("through", timeline.agg(F.max("day")).scalar()))
    net_change = F.when(F.col("day") == F.col("since"), F.col("change")).otherwise(0)
    return (
        active_counts.filter(F.col("active_users") > 0)
        .withColumn("day", F.explode(F.sequence("since", "through")))
        .select("day", "plan", "active_users", net_change.alias("net_change"))
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end active users and retention for each monthly signup cohort."""
    month = F.trunc(F.to_date("at"), "month")
    timeline = _read_timeline(spark, data_dir).withColumn("month", month)
    monthly_states = max_per_key(timeline, ["user_id", "month"], TIMELINE_ORDER)
    user_window = Window.partitionBy("user_id").orderBy("month")
    active_flag = F.when(_is_active(), 1).otherwise(0)
    monthly_deltas = (
        monthly_states.select(
            F.min("month").over(user_window).alias("cohort_month"),
            "month",
            (active_flag - F.lag(active_flag, 1, 0).over(user_window)).alias("change"),
        )
        .groupBy("cohort_month", "month")
        .agg(F.sum("change").alias("change"), F.count("*").alias("users"))
    )

    cohort_window = Window.partitionBy("cohort_month").orderBy("month")
    active_counts = monthly_deltas.select(
        "cohort_month",
        F.col("month").alias("since"),
        F.add_months(F.lead("month").over(cohort_window), -1).alias("through"),
        F.first("users").over(cohort_window).alias("cohort_users"),
        F.sum("change").over(cohort_window).alias("active_users"),
    ).withColumn(
        "through", F.coalesce("through", timeline.agg(F.max("month")).scalar())
    )
    age_bounds = [
        F.months_between(bound, "cohort_month").cast("int")
        for bound in ("since", "through")
    ]
    return active_counts.withColumn("age", F.explode(F.sequence(*age_bounds))).select(
        "cohort_month",
        F.add_months("cohort_month", "age").alias("month"),
        F.col("age").cast("bigint").alias("months_since"),
        "cohort_users",
        "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"),
    )


def subscription_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival curves for time to first cancellation, by starting plan.

    Users who have not cancelled are right-censored at the latest timestamp in the table.
    """
    timeline = _read_timeline(spark, data_dir)
    users = timeline.groupBy("user_id").agg(
        F.min(F.struct(*TIMELINE_ORDER)).alias("start"),
        F.min(F.when(F.col("status") == "Cancelled", F.col("at"))).alias(
            "cancelled_at"
        ),
    )
    end_time = F.coalesce("cancelled_at", timeline.agg(F.max("at")).scalar())
    duration_days = F.datediff(F.to_date(end_time), F.to_date("start.at")).cast(
        "bigint"
    )
    durations = (
        users.select("start.plan", duration_days.alias("days"), "cancelled_at")
        .groupBy("plan", "days")
        .agg(F.count("*").alias("ended"), F.count("cancelled_at").alias("cancelled"))
    )
    plan_window = Window.partitionBy("plan")
    at_risk = F.sum("ended").over(plan_window.orderBy(F.desc("days")))
    survival = F.product(1 - F.col("cancelled") / F.col("at_risk")).over(
        plan_window.orderBy("days")
    )
    return (
        durations.withColumn("at_risk", at_risk)
        .filter(F.col("cancelled") > 0)
        .select("plan", "days", "at_risk", "cancelled", survival.alias("survival"))
    )


def _read_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return subscription_timeline(read_raw(spark, data_dir, "subscription"))


def _is_active() -> Column:
    return F.col("status") == "Active"
