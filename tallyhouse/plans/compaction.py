"""Compaction of small files from daily syncs and late-arriving rows into a few files per day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.sets import occurrences, stack
from tallyhouse.schemas import FEED_SCHEMAS, FEEDS
from tallyhouse.session import run_in_parallel, materialize
from tallyhouse.sources.batch_table import BatchTable, Part
from tallyhouse.streaming.feeds import process_batches, read_feed_stream, get_job_folder

MAX_ROWS_PER_FILE = 500_000

# Placeholder batch id for compacted parts, each of which holds one written date.
_COMPACTED = "compacted"


class CompactionError(RuntimeError):
    """Raised when the rewritten rows differ from the stored rows; the rewrite is not committed."""


def compact_raw_layer(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    max_rows: int = MAX_ROWS_PER_FILE,
) -> DataFrame:
    """Ingest each feed's new records into ``folder`` by sync date, then compact them by day."""
    folder = get_job_folder(spark, folder, "deliveries")

    def ingest_and_compact(feed: str) -> DataFrame:
        table = BatchTable(spark, f"{folder}/feed_{feed}", FEED_SCHEMAS[feed])
        append_daily_syncs(read_feed_stream(spark, data_dir, feed), table)
        return compact_by_day(table, max_rows)

    reports = run_in_parallel(spark, ingest_and_compact, FEEDS)
    return stack({f"feed_{feed}": report for feed, report in reports.items()})


def compact_table(
    spark: SparkSession, table: str, max_rows: int = MAX_ROWS_PER_FILE
) -> DataFrame:
    """Compact the feed table stored at the path ``table``."""
    return compact_by_day(BatchTable.open(spark, table), max_rows)


def append_daily_syncs(stream: DataFrame, table: BatchTable) -> None:
    """Append all records from the stream's unprocessed files, in separate files per sync date."""

    def append_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not table.has(batch_id):
            new_parts = table.write_by_label(batch_df, _day("synced_at"), batch_id)
            table.commit([*table.parts, *new_parts], batch_id)

    process_batches(stream, table.path, append_batch)


def compact_by_day(table: BatchTable, max_rows: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Compact each ``written_date`` into files of at most ``max_rows`` rows; report on all dates.

    Only dates with new rows are rewritten. The new files are validated against the old ones row by
    row and replace them in one atomic commit, so an interrupted run leaves the table unchanged.
    """
    if max_rows < 1:
        raise ValueError("A file must be allowed at least one row")
    uncompacted_df = table.scan(
        [part for part in table.parts if part.batch != _COMPACTED]
    )
    affected_days = {
        row[0] for row in uncompacted_df.select(_day("written_at")).distinct().collect()
    }
    unchanged_parts = [
        p
        for p in table.parts
        if p.batch == _COMPACTED and affected_days.isdisjoint(p.labels)
    ]
    source_df = table.scan(
        [part for part in table.parts if part not in unchanged_parts]
    )
    rewritten_parts = _rewrite(table, source_df, max_rows) if affected_days else []

    written_date = F.to_date("written_at").alias("written_date")
    count_diff = F.col("in_actual") - F.col("in_expected")
    counts_by_date = occurrences(table.scan(rewritten_parts), source_df).groupBy(
        written_date
    )
    audit = materialize(
        counts_by_date.agg(
            F.sum(count_diff).alias("gained"),
            F.sum(F.abs(count_diff)).alias("differing_rows"),
        )
    )
    if not audit.filter("differing_rows > 0").isEmpty():
        raise CompactionError(f"The rewritten files of {table.path} hold other rows")
    if affected_days:
        table.commit([*unchanged_parts, *rewritten_parts])

    compacted_df = table.read().select(
        written_date, "synced_at", F.input_file_name().alias("file")
    )
    daily_stats = compacted_df.groupBy("written_date").agg(
        F.count_distinct(F.to_date("synced_at")).alias("syncs"),
        F.count("*").alias("rows_after"),
        F.count_distinct("file").alias("files"),
    )
    report = daily_stats.join(audit, "written_date", "left").fillna(0)
    row_count_exprs = [
        "rows_after - gained AS rows_before",
        "rows_after",
        "differing_rows",
    ]
    return report.selectExpr("written_date", "syncs", *row_count_exprs, "files")


def _rewrite(table: BatchTable, rows: DataFrame, max_rows: int) -> list[Part]:
    """Rewrite rows by day. A day needing n files gets n salts, which always yield under 2n files."""
    with_day = rows.withColumn("_day", _day("written_at"))
    # Safe to broadcast: there is only one row per calendar day.
    file_counts = with_day.groupBy("_day").agg(
        F.ceil(F.count("*") / max_rows).alias("_files")
    )
    salted = with_day.withColumn(
        "_salt", F.xxhash64("record_id", F.spark_partition_id())
    )
    repartitioned = salted.join(F.broadcast(file_counts), "_day").repartition(
        "_day", F.pmod("_salt", "_files")
    )
    return table.write_by_label(repartitioned, F.col("_day"), _COMPACTED, max_rows)


def _day(time_col: str) -> Column:
    return F.unix_date(F.to_date(time_col))
