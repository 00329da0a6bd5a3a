"""Exactly-once ingestion of the sync feeds into the raw layer."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.sets import stack
from tallyhouse.schemas import FEED_SCHEMAS, FEEDS
from tallyhouse.session import run_in_parallel, scratch_folder
from tallyhouse.streaming.feeds import RecordLedger, process_batches, read_feed_stream


def ingest_feed(
    spark: SparkSession, data_dir: str, feed: str, folder: str
) -> RecordLedger:
    """Ingest a feed's unprocessed files into its ledger in ``folder``, and return the ledger."""
    ledger = _open_ledger(spark, folder, feed)
    process_batches(
        read_feed_stream(spark, data_dir, feed), f"{folder}/feed_{feed}", ledger.admit
    )
    return ledger


def read_ingested_records(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Read the records stored so far by :func:`ingest_feed`, with all columns as delivered."""
    return _open_ledger(spark, folder, feed).records()


def incremental_ingest(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest the three feeds in parallel and return the stored records.

    A rerun with the same ``folder`` reads only files that have arrived since the previous run.
    """
    folder = folder or scratch_folder(spark, "raw")
    ledgers = run_in_parallel(
        spark, lambda feed: ingest_feed(spark, data_dir, feed, folder), FEEDS
    )
    cols = ["record_id", "written_at", "synced_at", "id", "user_id"]
    return stack(
        {
            f"feed_{feed}": ledger.records().select(*cols)
            for feed, ledger in ledgers.items()
        }
    )


def _open_ledger(spark: SparkSession, folder: str, feed: str) -> RecordLedger:
    return RecordLedger(spark, f"{folder}/feed_{feed}", FEED_SCHEMAS[feed])
