"""Streaming data quality monitor that runs the declared subscription checks on incoming rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.sets import union_all, distinct_keys
from tallyhouse.quality.checks import Check, Relationship
from tallyhouse.quality.declared import SOURCE_CHECKS
from tallyhouse.session import materialize
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.raw import read_raw
from tallyhouse.streaming.feeds import (
    process_batches,
    process_new_records,
    read_feed_stream,
    get_job_folder,
)

_CHECKS = [check for check in SOURCE_CHECKS if check.table == "raw_subscription"]
_REPORT_KEY = ["sync_date", "column_name", "check_name"]
_REPORT_SCHEMA = """sync_date date, column_name string, check_name string,
    records bigint, failures bigint"""


def stream_quality_monitor(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain a report in ``folder`` of failure counts per sync date and check.

    Only the earliest synced record for an id passes the uniqueness check, and only if the id is not
    in the raw subscription table. Rerun with the same folder to process new files, or pass a
    trigger interval in ``every`` to keep the job running.
    """
    folder = get_job_folder(spark, folder, "quality_monitor")
    report = BatchTable(spark, f"{folder}/report", _REPORT_SCHEMA)
    stream_df = read_feed_stream(spark, data_dir, "subscription")
    stream_df = stream_df.withColumn("sync_date", F.to_date("synced_at"))
    users = BatchTable(spark, f"{folder}/users", "user_id string", keys=["user_id"])
    users.replace(
        distinct_keys([read_raw(spark, data_dir, "user")], "user_id"), "start"
    )
    # first_use is the id's earliest sync date, or null if the id is in the raw subscription table.
    seen_ids = BatchTable(
        spark, f"{folder}/ids", "id bigint, first_use date", keys=["id"]
    )
    seen_ids.replace(
        distinct_keys([read_raw(spark, data_dir, "subscription")], "id"), "start"
    )

    def upsert_users(profiles_df: DataFrame, batch: str) -> None:
        users.upsert(distinct_keys([profiles_df], "user_id"), batch)

    def apply_batch(batch_df: DataFrame, batch: str) -> None:
        process_batches(
            read_feed_stream(spark, data_dir, "user"),
            f"{folder}/profiles",
            upsert_users,
        )
        users_df = users.matching(batch_df).withColumn("is_known", F.lit(True))
        counts_df = _count_provisional_failures(
            salted_join(batch_df, users_df, "user_id", "left")
        )
        first_df = materialize(
            _find_first_occurrences(batch_df, seen_ids.matching(batch_df))
        )
        # Commit the report first, because it depends on the state of seen_ids before this batch.
        report.accumulate(
            union_all([counts_df, _build_corrections(first_df)]), _REPORT_KEY, batch
        )
        seen_ids.upsert(first_df, batch)

    process_new_records(stream_df, folder, apply_batch, every)
    return report.read()


def _count_provisional_failures(batch_df: DataFrame) -> DataFrame:
    """Build report rows for a batch, provisionally counting every id as a duplicate."""

    def evaluate_check(check: Check) -> Column:
        is_failure = check.concerns(F.col(check.column))
        if isinstance(check, Relationship):
            is_failure &= F.col("is_known").isNull()
        return _report_row(
            check.column, check.name, F.count("*"), F.count_if(is_failure)
        )

    results = F.array(*map(evaluate_check, _CHECKS)).alias("outcomes")
    return (
        batch_df.groupBy("sync_date")
        .agg(results)
        .select("sync_date", F.inline("outcomes"))
    )


def _find_first_occurrences(batch_df: DataFrame, seen_ids_df: DataFrame) -> DataFrame:
    """Return the previous and updated first sync date of each batch id not in the raw table."""
    ids_df = (
        batch_df.dropna(subset=["id"])
        .groupBy("id")
        .agg(F.min("sync_date").alias("now"))
    )
    prior_df = seen_ids_df.selectExpr(
        "id", "first_use AS before", "first_use IS NULL AS is_stored"
    )
    feed_only_df = ids_df.join(prior_df, "id", "left").filter("is_stored IS NOT TRUE")
    return feed_only_df.select(
        "id", "before", F.least("now", "before").alias("first_use")
    )


def _build_corrections(first_occurrences_df: DataFrame) -> DataFrame:
    """Build report rows that retract the uniqueness failure for each id's first occurrence.

    A late-arriving record may turn out to be the first occurrence. The failure then moves from its
    sync date to that of the record previously treated as first.
    """
    deltas = F.array(
        F.struct(F.col("first_use").alias("sync_date"), F.lit(-1).alias("change")),
        F.struct(F.col("before").alias("sync_date"), F.lit(1).alias("change")),
    )
    correction = _report_row("id", "unique", F.lit(0), F.col("change"))
    deltas_df = first_occurrences_df.select(F.inline(deltas)).dropna()
    return deltas_df.withColumn("correction", correction).select(
        "sync_date", "correction.*"
    )


def _report_row(
    column: str, check: str, record_count: Column, failure_count: Column
) -> Column:
    return F.struct(
        F.lit(column).alias("column_name"),
        F.lit(check).alias("check_name"),
        record_count.alias("records"),
        failure_count.alias("failures"),
    )
