"""Row-level purchase screening: rule violations, duplicate charges and revenue outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import cents, net_cents, to_money, round_cents
from tallyhouse.functions.times import DAY, seconds_between
from tallyhouse.models.users import current_plans, drop_null_user_ids
from tallyhouse.operators.joins import salted_join, skew_join
from tallyhouse.operators.quantiles import with_cumulative_weight, weighted_median
from tallyhouse.operators.running import preceding, with_running_aggregates
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.schemas import PURCHASE_RANGES
from tallyhouse.session import materialize
from tallyhouse.sources.raw import read_raw, read_deduplicated_feed
from tallyhouse.sources.warehouse import QUALITY, Warehouse


def screen_purchases(purchases: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add an ``accepted`` flag and ``reasons``, a comma-separated list of violated rules."""
    id_counts = purchases.groupBy("id").agg(F.count("*").alias("_id_rows"))
    users = profiles.select("user_id", F.lit(True).alias("_known")).distinct()
    flagged = salted_join(
        purchases, id_counts.filter(F.col("_id_rows") > 1), "id", "left"
    )
    flagged = skew_join(
        flagged, users, "user_id", "left", hot=find_hot_keys(purchases, ["user_id"])
    )

    violations = {
        "null_id": F.col("id").isNull(),
        "repeated_id": F.col("_id_rows").isNotNull(),
        "unknown_user": F.col("user_id").isNotNull() & F.col("_known").isNull(),
        "revenue_range": ~F.col("revenue").between(*PURCHASE_RANGES["revenue"]),
        "quantity_range": ~F.col("quantity").between(*PURCHASE_RANGES["quantity"]),
        "discount_range": ~F.col("discount_amount").between(
            *PURCHASE_RANGES["discount_amount"]
        ),
        "rating_range": ~F.col("rating").between(*PURCHASE_RANGES["rating"]),
    }
    reasons = F.concat_ws(
        ",", *[F.when(condition, rule) for rule, condition in violations.items()]
    )
    accepted = (reasons == "").alias("accepted")
    return flagged.select(*purchases.columns, accepted, reasons.alias("reasons"))


def quarantine_bad_details(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split purchases into the tables ``clean_purchases`` and ``quarantined_purchases``.

    Both tables come from a single partitioned write, so they stay consistent. Returns their union.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    purchases = read_raw(spark, data_dir, "subscription_details")
    screened = screen_purchases(purchases, read_raw(spark, data_dir, "user"))
    version_dir = warehouse.write_version(
        screened, "screened_purchases", QUALITY, "accepted"
    )
    clean = warehouse.register(
        f"{version_dir}/accepted=true", "clean_purchases", QUALITY, purchases.schema
    )
    quarantined = warehouse.register(
        f"{version_dir}/accepted=false",
        "quarantined_purchases",
        QUALITY,
        screened.drop("accepted").schema,
    )
    return clean.withColumns(
        {"accepted": F.lit(True), "reasons": F.lit("")}
    ).unionByName(quarantined.withColumn("accepted", F.lit(False)))


def repeated_charges(
    spark: SparkSession, data_dir: str, within_seconds: int = DAY
) -> DataFrame:
    """List synced purchases that charge a user the same net amount again within the time limit.

    These are distinct source rows, so deduplicating the feed does not catch them. On a card
    statement they look like double billing, which makes them the most likely to be disputed.
    """
    order_by = ["written_at", "record_id"]
    charges = (
        drop_null_user_ids(
            read_deduplicated_feed(spark, data_dir, "subscription_details")
        )
        .select(*order_by, "user_id", to_money(net_cents()).alias("net_revenue"))
        .filter(F.col("net_revenue") > 0)
    )
    previous = preceding(F.max, F.struct(*order_by))
    with_previous = with_running_aggregates(
        charges, ["user_id", "net_revenue"], order_by, previous=previous
    )
    gap_seconds = seconds_between(F.col("previous.written_at"), F.col("written_at"))
    return with_previous.filter(gap_seconds <= within_seconds).select(
        "record_id",
        "user_id",
        "written_at",
        "net_revenue",
        F.col("previous.record_id").alias("repeats_record_id"),
        gap_seconds.cast("double").alias("seconds_later"),
    )


def revenue_outliers(
    spark: SparkSession, data_dir: str, mad_threshold: float = 8
) -> DataFrame:
    """Flag purchases whose revenue is an outlier for their plan and quantity.

    An outlier is more than ``mad_threshold`` median absolute deviations (MAD) from the group
    median. Both medians are exact and come from a histogram of whole cents, which avoids sorting
    each group's purchases.
    """
    group_keys = ["plan", "quantity"]
    purchases = (
        read_raw(spark, data_dir, "subscription_details")
        .dropna(subset=["revenue", "quantity"])
        .select(
            "id",
            "user_id",
            "quantity",
            round_cents(cents(F.col("revenue"))).alias("cents"),
        )
    )
    plans = current_plans(read_raw(spark, data_dir, "subscription"))
    purchases_with_plan = materialize(salted_join(purchases, plans, "user_id", "left"))
    abs_deviation = F.abs(F.col("cents") - F.col("median"))

    amount_counts = materialize(
        purchases_with_plan.groupBy(*group_keys, "cents").count()
    )
    medians = (
        with_cumulative_weight(amount_counts, group_keys, "cents", "count")
        .groupBy(*group_keys)
        .agg(weighted_median("cents").alias("median"))
    )
    deviation_counts = materialize(
        skew_join(amount_counts, medians, group_keys, nulls_match=True)
        .groupBy(*group_keys, "median", abs_deviation.alias("distance"))
        .agg(F.sum("count").alias("count"))
    )
    group_stats = materialize(
        with_cumulative_weight(deviation_counts, group_keys, "distance", "count")
        .groupBy(*group_keys, "median")
        .agg(weighted_median("distance").alias("spread"))
    )
    return (
        skew_join(purchases_with_plan, group_stats, group_keys, nulls_match=True)
        .filter(abs_deviation > F.col("spread") * mad_threshold)
        .select(
            "id",
            "user_id",
            *group_keys,
            (F.col("cents") / 100).alias("revenue"),
            (F.col("median") / 100).alias("median_revenue"),
            (F.col("spread") / 100).alias("median_deviation"),
        )
    )
