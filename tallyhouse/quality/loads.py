"""Audits of ingestion into the raw layer: the two-hourly loads and the daily sync."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.functions.json_text import json_field_types
from tallyhouse.functions.times import (
    DAY,
    LOAD_INTERVAL,
    format_timestamp,
    period_start,
    add_seconds,
    seconds_between,
    to_epoch,
)
from tallyhouse.models.users import drop_null_user_ids
from tallyhouse.operators.quantiles import with_cumulative_weight, weighted_percentile
from tallyhouse.operators.sets import stack
from tallyhouse.schemas import FEEDS, RAW_SCHEMAS, SOURCE_TABLES, TIMESTAMPED_TABLES
from tallyhouse.session import materialize
from tallyhouse.sources.raw import (
    loaded_at,
    read_deliveries,
    read_landing_lines,
    read_raw,
)


def load_stamp_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five timestamped tables' load times as timestamps, epoch seconds and strings."""
    load_time = F.col("loaded_at")
    derived_columns = {
        "epoch_seconds": to_epoch(load_time),
        "stamp_text": format_timestamp(load_time),
    }
    return _read_load_timestamps(spark, data_dir).withColumns(derived_columns)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each timestamped table's latest load and how many loads it lags the freshest table.

    This detects tables that have stopped receiving rows, which leave no gap between loads.
    """
    tables = [f"raw_{table}" for table in TIMESTAMPED_TABLES]
    latest = [
        period_start(
            F.max(F.when(F.col("table_name") == table, F.col("loaded_at")))
        ).alias(table)
        for table in tables
    ]
    loads = (
        _read_load_timestamps(spark, data_dir)
        .agg(*latest)
        .withColumn("freshest", F.greatest(*tables))
    )
    loads_behind = (
        seconds_between(F.col("last_load"), F.col("freshest")) / LOAD_INTERVAL
    )
    return loads.unpivot("freshest", tables, "table_name", "last_load").select(
        "table_name", "last_load", loads_behind.cast("bigint").alias("loads_behind")
    )


def missed_load_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which a table missed its two-hourly loads."""
    load_slot = period_start(F.col("loaded_at")).alias("gap_end")
    loads = (
        _read_load_timestamps(spark, data_dir)
        .select("table_name", load_slot)
        .distinct()
    )
    # Each table's window partition has at most twelve rows per calendar day.
    previous_slot = F.lag("gap_end").over(
        Window.partitionBy("table_name").orderBy("gap_end")
    )
    intervals = loads.withColumn("gap_start", add_seconds(previous_slot, LOAD_INTERVAL))
    gap_seconds = seconds_between(F.col("gap_start"), F.col("gap_end"))
    missed = (gap_seconds / LOAD_INTERVAL).cast("bigint").alias("missed_loads")
    return intervals.filter(gap_seconds > 0).select(
        "table_name", "gap_start", "gap_end", missed
    )


def partial_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect partial loads by counting the users missing from some of the source tables."""
    purchases = read_raw(spark, data_dir, "subscription_details").select("user_id")
    source_rows = _read_load_timestamps(spark, data_dir).unionByName(
        stack({"raw_subscription_details": purchases}), allowMissingColumns=True
    )
    table_names = sorted(f"raw_{table}" for table in SOURCE_TABLES)
    missing_tables = [
        F.when(~F.bool_or(F.col("table_name") == name), name) for name in table_names
    ]
    users = (
        drop_null_user_ids(source_rows)
        .groupBy("user_id")
        .agg(
            period_start(F.min("loaded_at")).alias("load_start"),
            F.concat_ws(",", *missing_tables).alias("missing_tables"),
        )
    )
    incomplete = users.filter(F.col("missing_tables") != "")
    return incomplete.groupBy("load_start", "missing_tables").agg(
        F.count("*").alias("users")
    )


def replication_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report replication lag and delivery counts per feed and day."""
    columns = [
        "record_id",
        F.to_date("written_at").alias("written_date"),
        seconds_between(F.col("written_at"), F.col("synced_at")).alias("lag"),
    ]
    feeds = {
        f"feed_{t}": read_deliveries(spark, data_dir, t).select(*columns) for t in FEEDS
    }
    group_keys = ["table_name", "written_date"]
    histogram = (
        stack(feeds)
        .groupBy(*group_keys, "lag")
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("record_id").alias("records"),
        )
    )
    lag, records = F.col("lag"), F.col("records")
    return (
        with_cumulative_weight(materialize(histogram), group_keys, "lag", "records")
        .groupBy(*group_keys)
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum(records).alias("records"),
            F.sum(F.when(lag > DAY, records).otherwise(0)).alias("late_records"),
            (F.sum(lag * records).cast("double") / F.sum(records)).alias(
                "mean_lag_seconds"
            ),
            weighted_percentile("lag", 95).cast("double").alias("p95_lag_seconds"),
            F.max(lag).cast("double").alias("max_lag_seconds"),
        )
    )


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types in incoming batches, flagging fields not in the schema."""
    fields = read_landing_lines(spark, data_dir).select(
        "table_name", "batch_at", F.inline(json_field_types(F.col("line_text")))
    )
    observed_fields = fields.groupBy("table_name", "field_name", "json_type").agg(
        F.count("*").alias("lines"),
        F.min("batch_at").alias("first_batch_at"),
        F.max("batch_at").alias("last_batch_at"),
    )
    declared = [
        F.when(F.col("table_name") == table, F.col("field_name").isin(schema.names))
        for table, schema in RAW_SCHEMAS.items()
    ]
    return observed_fields.withColumn("declared", F.coalesce(*declared, F.lit(False)))


def _read_load_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    def read_timestamps(table: str) -> DataFrame:
        load_time = loaded_at(table).alias("loaded_at")
        return read_raw(spark, data_dir, table).select("id", "user_id", load_time)

    return stack(
        {f"raw_{table}": read_timestamps(table) for table in TIMESTAMPED_TABLES}
    )
