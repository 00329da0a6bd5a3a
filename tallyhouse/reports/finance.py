"""Breakdowns that reconcile with the finance marts, including join fan-out and id collisions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import net_cents, net_revenue
from tallyhouse.functions.times import calendar_parts
from tallyhouse.models.marts import (
    PAYMENT_INSTRUMENT_TABLES,
    MART_SOURCES,
    fact_totals,
    fan_out_factor,
    count_payment_instruments,
    aggregate_plan_totals,
    total_net_revenue,
)
from tallyhouse.models.staging import stage_subscription, user_load_times
from tallyhouse.operators.joins import left_join_all, salted_join, skew_join
from tallyhouse.operators.sets import union_all, distinct_keys
from tallyhouse.schemas import SUBSCRIPTION_ATTRIBUTES
from tallyhouse.session import materialize, scratch_folder
from tallyhouse.sources.raw import (
    read_deliveries,
    read_raw_tables,
    read_deduplicated_feed,
)


def monthly_plan_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the revenue mart down by the month of each fact's date, with running totals."""
    raw = read_raw_tables(spark, data_dir)
    dated_totals = fact_totals(raw, per_user=_fact_months(raw["user"]))
    monthly = aggregate_plan_totals(
        dated_totals, stage_subscription(raw["subscription"]), "year", "month"
    )
    month_window = Window.partitionBy("plan").orderBy(
        F.col("year") * 12 + F.col("month")
    )
    dated_cents = F.sum(F.when(F.col("year").isNotNull(), F.col("net_cents")))
    return monthly.select(
        "plan",
        "year",
        "month",
        "facts",
        total_net_revenue().alias("net_revenue"),
        (dated_cents.over(month_window) / 100).alias("running_net_revenue"),
        (dated_cents.over(month_window.rangeBetween(-1, -1)) / 100).alias(
            "previous_net_revenue"
        ),
    )


def plan_revenue_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill snapshots of the revenue mart as of each daily sync.

    A joined row takes effect once all three of its source rows have arrived: the purchase, the
    buyer's subscription row and the subscription row matched to it by id. Daily deltas are computed
    in one pass and accumulated with a running sum, which avoids rebuilding the mart for each day.
    """
    raw = read_raw_tables(spark, data_dir, MART_SOURCES)
    sync_date = F.to_date("synced_at")

    def read_with_sync_date(table: str, *columns: str) -> DataFrame:
        """Union stored and synced rows; stored rows have a null ``since``, which sorts first."""
        synced = read_deduplicated_feed(spark, data_dir, table).select(
            *columns, sync_date.alias("since")
        )
        return synced.unionByName(raw[table].select(*columns), allowMissingColumns=True)

    subscriptions = read_with_sync_date("subscription", "user_id", "id", "plan")
    subscription_counts = subscriptions.groupBy(
        "id", "plan", F.col("since").alias("paired_since")
    ).agg(F.count("*").alias("paired_rows"))
    user_spend = (
        read_with_sync_date(
            "subscription_details", "user_id", "revenue", "discount_amount"
        )
        .groupBy("user_id", F.col("since").alias("spent_since"))
        .agg(F.sum(net_cents()).alias("cents"))
        .join(count_payment_instruments(raw), "user_id", "left")
        .withColumn(
            "cents",
            F.col("cents") * fan_out_factor(PAYMENT_INSTRUMENT_TABLES, "double"),
        )
    )
    subscription_spend = (
        salted_join(subscriptions.drop("plan"), user_spend, "user_id")
        .groupBy("id", F.greatest("since", "spent_since").alias("since"))
        .agg(F.sum("cents").alias("cents"))
    )
    daily_deltas = (
        subscription_spend.join(subscription_counts, "id")
        .groupBy("plan", F.greatest("since", "paired_since").alias("since"))
        .agg(F.sum(F.col("cents") * F.col("paired_rows")).alias("net_cents"))
    )

    day_window = Window.partitionBy("plan").orderBy("since")
    running_totals = daily_deltas.withColumns(
        {
            "net_cents": F.sum("net_cents").over(day_window),
            "until": F.lead("since").over(day_window),
        }
    )
    feeds = [
        read_deliveries(spark, data_dir, t)
        for t in ("subscription", "subscription_details")
    ]
    snapshot_dates = union_all(feed.select("synced_at") for feed in feeds).agg(
        F.collect_set(sync_date)
    )
    as_of_date = F.col("as_of_date")
    since = F.col("since")
    until = F.col("until")
    return (
        running_totals.withColumn("days", snapshot_dates.scalar())
        .withColumn("as_of_date", F.explode("days"))
        .filter(
            (since.isNull() | (as_of_date >= since))
            & (until.isNull() | (as_of_date < until))
        )
        .select("as_of_date", "plan", total_net_revenue())
    )


def transaction_wide_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export the facts with their subscription attributes and month as one flat Parquet table.

    Overwrites ``transactions_wide.parquet`` in ``folder``. Attributes are joined to the
    subscriptions before the join with purchases, so the fanned-out rows are written directly
    without being shuffled.
    """
    raw = read_raw_tables(spark, data_dir)
    purchases = raw["subscription_details"]
    subscriptions = stage_subscription(raw["subscription"])
    subscription_keys = subscriptions.select("user_id", "subscription_id")
    buyer_keys = skew_join(
        subscription_keys, distinct_keys([purchases], "user_id"), "user_id", "left_semi"
    )
    buyer_subscriptions = materialize(
        skew_join(buyer_keys, subscriptions.drop("user_id"), "subscription_id")
    )
    instruments = [raw[table].select("user_id") for table in PAYMENT_INSTRUMENT_TABLES]
    facts = left_join_all(
        purchases,
        [buyer_subscriptions, _fact_months(raw["user"]), *instruments],
        "user_id",
    )
    wide_df = facts.filter(F.col("subscription_id").isNotNull()).select(
        F.col("id").alias("transaction_id"),
        "user_id",
        "subscription_id",
        *SUBSCRIPTION_ATTRIBUTES,
        "quantity",
        "revenue",
        "discount_amount",
        net_revenue().alias("net_revenue"),
        "rating",
        "year",
        "month",
    )
    export_path = (
        f"{folder or scratch_folder(spark, 'export')}/transactions_wide.parquet"
    )
    wide_df.write.mode("overwrite").parquet(export_path)
    return spark.read.schema(wide_df.schema).parquet(export_path)


def _fact_months(profiles: DataFrame) -> DataFrame:
    """Return the ``year`` and ``month`` that the date dimension assigns to each user's facts."""
    date_parts = calendar_parts(F.col("dt_timestamp"))
    return user_load_times(profiles).select(
        "user_id", date_parts["year"], date_parts["month"]
    )
