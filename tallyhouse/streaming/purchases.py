"""Streaming aggregations and alerts over the purchase feed.

Each job keeps its checkpoint and tables in a subfolder of ``folder``; rerun it with the same folder
to process new data incrementally. A job returns its current result, or keeps running if ``every``
specifies a trigger interval.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.money import cents, net_cents, to_money
from tallyhouse.functions.times import HOUR, period_start, add_seconds
from tallyhouse.models import marts
from tallyhouse.models.users import drop_null_user_ids
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.temporal import sessionize
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.raw import read_raw_tables
from tallyhouse.sources.warehouse import FINANCE, Warehouse
from tallyhouse.streaming.feeds import (
    process_new_records,
    read_feed_stream,
    get_job_folder,
)

_WINDOW_SCHEMA = """window_start timestamp_ntz, purchases bigint, units bigint,
    revenue_cents double, discount_cents double, net_cents double"""
_PAIR_SCHEMA = """user_id string, plan string, paired_rows bigint,
    credit_card bigint, stripe bigint, bank bigint"""
_BURST_SCHEMA = """user_id string, first_at timestamp_ntz, last_at timestamp_ntz,
    purchases bigint, net_cents double"""


def stream_revenue_windows(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain purchase and revenue totals per two-hour load window, including late records."""
    folder = get_job_folder(spark, folder, "revenue_windows")
    windows = BatchTable(spark, f"{folder}/windows", _WINDOW_SCHEMA)

    def apply_batch(batch_df: DataFrame, batch: str) -> None:
        increments_df = batch_df.select(
            period_start(F.col("written_at")).alias("window_start"),
            F.lit(1).alias("purchases"),
            F.col("quantity").alias("units"),
            cents(F.col("revenue")).alias("revenue_cents"),
            cents(F.col("discount_amount")).alias("discount_cents"),
            net_cents().alias("net_cents"),
        )
        windows.accumulate(increments_df, ["window_start"], batch)

    process_new_records(
        _read_purchase_stream(spark, data_dir, "quantity"), folder, apply_batch, every
    )
    return windows.read().select(
        "window_start",
        "purchases",
        "units",
        to_money(F.col("revenue_cents")).alias("revenue"),
        to_money(F.col("discount_cents")).alias("discount_amount"),
        to_money(F.col("net_cents")).alias("net_revenue"),
    )


def stream_plan_revenue(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
    warehouse: Warehouse | None = None,
) -> DataFrame:
    """Incrementally update both finance marts in ``warehouse`` as purchases arrive.

    The other source tables are snapshotted on the first run. The join fan-out per user and plan is
    precomputed then, so each batch needs only one join between its users and the fan-out table.
    """
    folder = get_job_folder(spark, folder, "plan_revenue")
    warehouse = warehouse or Warehouse.scratch(spark)
    raw_tables = read_raw_tables(spark, data_dir, marts.MART_SOURCES)
    fan_out = BatchTable(spark, f"{folder}/pairs", _PAIR_SCHEMA)
    if not fan_out.has("start"):
        fan_out.replace(_compute_purchase_fan_out(raw_tables), "start")

    def compute_increments(purchases_df: DataFrame) -> DataFrame:
        joined_df = fan_out.read().join(
            marts.purchase_totals(purchases_df, "user_id"), "user_id"
        )
        scaled_df = marts.scale_by_fan_out(
            joined_df, ["paired_rows", *marts.PAYMENT_INSTRUMENT_TABLES]
        )
        return scaled_df.select("plan", *marts.MEASURES)

    initial_df = compute_increments(raw_tables["subscription_details"])
    totals = BatchTable(spark, f"{folder}/totals", initial_df.schema)
    totals.accumulate(initial_df, ["plan"], "start")

    def publish_mart(mart: str) -> None:
        warehouse.save(marts.MARTS[mart](totals.read()), mart, FINANCE)

    def apply_batch(batch_df: DataFrame, batch: str) -> None:
        totals.accumulate(compute_increments(batch_df), ["plan"], batch)
        run_in_parallel(spark, publish_mart, marts.MARTS)

    process_new_records(
        _read_purchase_stream(spark, data_dir, "user_id", "rating"),
        folder,
        apply_batch,
        every,
    )
    measures = [marts.total_net_revenue(), marts.avg_discount_amount()]
    return totals.read().select("plan", "facts", *measures)


def stream_purchase_bursts(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
    gap_seconds: int = 3 * HOUR,
    min_purchases: int = 3,
) -> DataFrame:
    """Find user sessions of at least ``min_purchases`` purchases, at most ``gap_seconds`` apart.

    Sessions of every size are stored, because a late record may extend or merge them. Each batch
    upserts only the sessions it changes; one merged into another gets a zero-purchase tombstone.
    """
    folder = get_job_folder(spark, folder, "purchase_bursts")
    sessions = BatchTable(
        spark, f"{folder}/runs", _BURST_SCHEMA, keys=["user_id", "first_at"]
    )

    def apply_batch(batch_df: DataFrame, batch: str) -> None:
        new_df = batch_df.groupBy(
            "user_id", period_start(F.col("written_at"), gap_seconds)
        ).agg(
            F.min("written_at").alias("first_at"),
            F.max("written_at").alias("last_at"),
            F.count("*").alias("purchases"),
            F.sum(net_cents()).alias("net_cents"),
        )
        cutoff = batch_df.agg(add_seconds(F.min("written_at"), -gap_seconds)).scalar()
        stored_df = (
            sessions.matching(batch_df)
            .filter("purchases > 0")
            .filter(F.col("last_at") >= cutoff)
        )
        intervals_df = stored_df.withColumn("is_new", F.lit(False)).unionByName(
            new_df.select(*stored_df.columns, F.lit(True).alias("is_new"))
        )
        sessions.upsert(_merge_sessions(intervals_df, gap_seconds), batch)

    process_new_records(
        drop_null_user_ids(_read_purchase_stream(spark, data_dir, "user_id")),
        folder,
        apply_batch,
        every,
    )
    bursts_df = sessions.read().filter(F.col("purchases") >= min_purchases)
    return bursts_df.withColumn("net_revenue", to_money(F.col("net_cents"))).drop(
        "net_cents"
    )


def _compute_purchase_fan_out(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return counts per user and plan whose product is a purchase's join fan-out in the marts."""
    id_counts_df = raw_tables["subscription"].groupBy("id", "plan").count()
    return (
        salted_join(
            raw_tables["subscription"].select("user_id", "id"), id_counts_df, "id"
        )
        .groupBy("user_id", "plan")
        .agg(F.sum("count").alias("paired_rows"))
        .join(marts.count_payment_instruments(raw_tables), "user_id", "left")
    )


def _merge_sessions(intervals_df: DataFrame, gap_seconds: int) -> DataFrame:
    """Return sessions containing a new interval, plus tombstones for the sessions they replace."""
    merged_df = (
        sessionize(intervals_df, "user_id", "first_at", "last_at", gap_seconds)
        .groupBy("user_id", "session")
        .agg(
            F.min("first_at").alias("start"),
            F.max("last_at").alias("last_at"),
            F.sum("purchases").alias("purchases"),
            F.sum("net_cents").alias("net_cents"),
            F.bool_or("is_new").alias("changed"),
            F.collect_set(F.when(~F.col("is_new"), F.col("first_at"))).alias(
                "stored_starts"
            ),
        )
        .filter("changed")
        .withColumn(
            "first_at", F.explode(F.array_union("stored_starts", F.array("start")))
        )
    )
    is_current = F.col("first_at") == F.col("start")
    return merged_df.withColumn(
        "purchases", F.when(is_current, F.col("purchases")).otherwise(0)
    )


def _read_purchase_stream(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    stream_df = read_feed_stream(spark, data_dir, "subscription_details")
    return stream_df.select(
        "record_id", "written_at", "revenue", "discount_amount", *columns
    )
