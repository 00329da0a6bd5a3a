"""Approximate reports built on mergeable sketches, avoiding the shuffle cost of exact results."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import net_revenue
from tallyhouse.models.users import current_plans, drop_null_user_ids
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.sets import union_all
from tallyhouse.session import materialize
from tallyhouse.sources.raw import read_deliveries, read_raw

# 2**14 registers give a standard error of 0.8% in 8 KiB.
HLL_REGISTER_BITS = 14

PERCENTILES = (1, 25, 50, 75, 90, 99)
# The rank error of an approximate percentile is at most the row count divided by this value.
PERCENTILE_ACCURACY = 5_000

MONITORED_KEYS = {
    "subscription_details": "user_id",
    "credit_card": "credit_card_number",
    "stripe": "valid_card",
}


def approx_paying_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily paying users per plan and estimate the rolling seven-day distinct count.

    Builds one HyperLogLog sketch per plan and day, then unions the trailing seven days' sketches.
    """
    daily_buyers = (
        drop_null_user_ids(read_deliveries(spark, data_dir, "subscription_details"))
        .groupBy("user_id", F.to_date("written_at").alias("day"))
        .agg(F.count_distinct("record_id").alias("purchases"))
    )
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), HLL_REGISTER_BITS).alias("hll")
    daily_sketches = (
        daily_buyers.join(
            current_plans(read_raw(spark, data_dir, "subscription")), "user_id", "left"
        )
        .groupBy("plan", "day")
        .agg(F.sum("purchases").alias("purchases"), F.count("*").alias("users"), sketch)
    )
    is_same_day = F.col("age") == 0
    return (
        daily_sketches.withColumn("age", F.explode(F.lit(list(range(7)))))
        .groupBy("plan", F.date_add("day", "age").alias("day"))
        .agg(
            F.sum(F.when(is_same_day, F.col("purchases"))).alias("purchases"),
            F.sum(F.when(is_same_day, F.col("users"))).alias("users_day"),
            F.hll_sketch_estimate(F.hll_union_agg("hll")).alias("users_week"),
        )
        .dropna(subset=["purchases"])
    )


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six percentiles of net revenue per purchase for each current plan."""
    purchases = read_raw(spark, data_dir, "subscription_details")
    purchase_revenue = purchases.select("user_id", net_revenue().alias("net")).dropna(
        subset=["net"]
    )
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    quantiles = F.percentile_approx("net", probabilities, PERCENTILE_ACCURACY)
    plans = current_plans(read_raw(spark, data_dir, "subscription"))
    return (
        salted_join(purchase_revenue, plans, "user_id", "left")
        .groupBy("plan")
        .agg(F.count("*").alias("n"), quantiles.alias("net_revenue"))
        .withColumn("percentile", F.lit(list(PERCENTILES)).cast("array<bigint>"))
        .select("plan", "n", F.inline(F.arrays_zip("percentile", "net_revenue")))
        .select("plan", "percentile", "n", "net_revenue")
    )


def approx_heavy_keys(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find the user IDs and card numbers that occur in more than ``share`` of a table's rows."""
    return union_all(
        find_heavy_hitters(read_raw(spark, data_dir, table), column, share).select(
            F.lit(f"raw_{table}").alias("table_name"),
            F.lit(column).alias("column_name"),
            "*",
        )
        for table, column in MONITORED_KEYS.items()
    )


def find_heavy_hitters(df: DataFrame, column: str, share: float) -> DataFrame:
    """Return the values that occur in more than ``share`` of a column's ``n`` non-null rows.

    The first pass counts rows in 100 / ``share`` hash buckets. Fewer than 1 / ``share`` buckets can
    exceed the threshold, and the second pass counts only the values in those candidate buckets.
    Other values are never shuffled, and each task merges only its own buckets.
    """
    bucket = F.pmod(F.xxhash64(column), math.ceil(100 / share)).alias("bucket")
    values = df.select(F.col(column).alias("value"), bucket).dropna()
    bucket_counts = materialize(values.groupBy("bucket").count())
    counts_with_total = bucket_counts.withColumn(
        "n", bucket_counts.agg(F.sum("count")).scalar()
    )
    candidate_buckets = counts_with_total.filter(F.col("count") > F.col("n") * share)
    return (
        values.join(F.broadcast(candidate_buckets), "bucket")
        .groupBy("value", "n")
        .agg(F.count("*").alias("estimated_rows"))
        .filter(F.col("estimated_rows") > F.col("n") * share)
    )
