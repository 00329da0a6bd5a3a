"""Exactly-once stream processing for the sync feeds.

The sync has at-least-once delivery and unbounded lateness, so no watermark is safe and streaming
state could never be evicted. These jobs keep their state in tables instead: a deduplication ledger
and the running result. Writes to both are atomic and idempotent per batch, so a job interrupted at
any point resumes without data loss or double counting.
"""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.schemas import FEED_SCHEMAS
from tallyhouse.session import releasing, scratch_folder
from tallyhouse.sources.batch_table import COMPACT_AT, SERIES_SEPARATOR, BatchTable
from tallyhouse.sources.files import Folder
from tallyhouse.sources.raw import feed_path

BATCH_BYTES_SETTING = "spark.tallyhouse.bytesPerBatch"
DEFAULT_BATCH_BYTES = 256 * 2**30

_BY_DAY = "by day"

ApplyBatch = Callable[[DataFrame, str], None]

# PySpark initializes its callback server lazily, and that initialization is not thread-safe.
_CALLBACK_SETUP = threading.Lock()


def get_job_folder(spark: SparkSession, folder: str | None, job: str) -> str:
    """Return a job's state folder, namespaced by job name so that jobs can share ``folder``."""
    return f"{folder}/{job}" if folder else scratch_folder(spark, job)


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, form: str
) -> DataFrame:
    """Read the file or folder at ``path`` as a stream of size-limited micro-batches."""
    parent, _, name = Folder(spark, path).full_path().rpartition("/")
    if not Folder(spark, parent).holds(name):
        raise FileNotFoundError(path)
    options = {
        "maxBytesPerTrigger": spark.conf.get(
            BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
        ),
        # By default, Spark ignores files more than a week older than the newest file seen.
        "maxFileAge": "36500d",
        "recursiveFileLookup": True,
        "mode": "FAILFAST",
    }
    # Use a glob, which can also match a single file; a plain path would have to be a folder.
    return spark.readStream.load(f"{parent}/{{{name}}}", form, schema, **options)


def read_feed_stream(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a feed as a stream with its declared schema, without deduplicating."""
    return read_file_stream(
        spark, feed_path(folder, table), FEED_SCHEMAS[table], "parquet"
    )


def process_batches(
    stream_df: DataFrame, folder: str, apply_batch: ApplyBatch, every: str | None = None
) -> None:
    """Call ``apply_batch`` with each pending micro-batch and its name, then stop.

    If ``every`` is a trigger interval such as ``10 minutes``, keep polling for new files instead of
    stopping. An interrupted batch is replayed with the same name and rows.
    """
    checkpoint = Folder(stream_df.sparkSession, f"{folder}/checkpoint")

    def apply_named_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch ids reset if the checkpoint is lost; the query id stops them matching old batches.
        with releasing():
            apply_batch(
                batch_df,
                f"{checkpoint.read('metadata')['id']}{SERIES_SEPARATOR}{batch_id}",
            )

    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _CALLBACK_SETUP:
        writer = stream_df.writeStream.foreachBatch(apply_named_batch).trigger(
            **trigger
        )
    writer.start(checkpointLocation=checkpoint.full_path()).awaitTermination()


class RecordLedger:
    """A stream's deduplicated records, each stored under the batch in which it first arrived.

    Duplicates share the same ``time`` value, so a batch is compared only with earlier batches that
    overlap its days. This keeps the cost of deduplication from growing with the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        identity: Sequence[str] = ("record_id",),
        time: str = "written_at",
    ):
        self._table = BatchTable(spark, f"{folder}/records", schema)
        self._identity = list(identity)
        self._day = F.unix_date(F.to_date(time))

    def admit(self, batch_df: DataFrame, batch: str) -> DataFrame:
        """Store and return the records not seen in any earlier batch."""
        if not self.has(batch):
            self.add(*self.unseen(batch_df), batch)
        return self.records_of(batch)

    def has(self, batch: str) -> bool:
        """Return whether the batch has already been committed."""
        return self._table.has(batch)

    def unseen(self, batch_df: DataFrame) -> tuple[DataFrame, set[int]]:
        """Return the deduplicated records not yet stored, and all epoch days in ``batch_df``."""
        # Collect only the batch's distinct days to the driver, not its rows.
        days = {row[0] for row in batch_df.select(self._day).distinct().collect()}
        seen_df = self.records_on(days)
        deduped_df = batch_df.dropDuplicates(self._identity)
        return (
            deduped_df.join(
                seen_df.select(*self._identity), self._identity, "left_anti"
            ),
            days,
        )

    def add(self, df: DataFrame, days: set[int], batch: str) -> None:
        """Append the output of :meth:`unseen`, keeping only the columns in the ledger's schema."""
        self._table.append(df, batch, days)

    def fold(self) -> None:
        """Compact all batches but the latest into daily partitions once enough have accumulated.

        This leaves one part per day, regardless of batch frequency. Only the days covered by those
        batches are rewritten, and their records can no longer be looked up by batch.
        """
        older_batches = self.batches()[:-1]
        if len(older_batches) < COMPACT_AT:
            return
        days = {day for batch in older_batches for day in self.days_of(batch)}
        *older_parts, latest_part = self._table.parts
        unchanged = [
            p for p in older_parts if p.batch == _BY_DAY and days.isdisjoint(p.labels)
        ]
        df = self._table.scan([p for p in older_parts if p not in unchanged])
        rebalanced_df = df.withColumn("_day", self._day).hint("rebalance", "_day")
        compacted = self._table.write_by_label(rebalanced_df, F.col("_day"), _BY_DAY)
        self._table.commit([*unchanged, *compacted, latest_part])

    def batches(self) -> list[str]:
        """Return the names of the batches that have not been compacted."""
        return [part.batch for part in self._table.parts if part.batch != _BY_DAY]

    def days_of(self, batch: str) -> list[int]:
        """Return the days covered by a batch's input, as days since the Unix epoch."""
        return [
            day
            for part in self._table.parts
            if part.batch == batch
            for day in part.labels
        ]

    def records(self) -> DataFrame:
        """Return all records in the ledger."""
        return self._table.read()

    def records_of(self, *batches: str) -> DataFrame:
        """Return the records first seen in the given batches."""
        return self._table.read_parts(lambda part: part.batch in batches)

    def records_on(self, days: set[int]) -> DataFrame:
        """Return the records for the given epoch days."""
        df = self._table.read_parts(lambda part: not days.isdisjoint(part.labels))
        return df.filter(self._day.isin(*days))


def process_new_records(
    stream_df: DataFrame, folder: str, apply_batch: ApplyBatch, every: str | None
) -> None:
    """Like :func:`process_batches`, but deduplicate records within and across batches first."""
    ledger = RecordLedger(stream_df.sparkSession, folder, stream_df.schema)

    def apply_deduplicated_batch(batch_df: DataFrame, batch: str) -> None:
        apply_batch(ledger.admit(batch_df, batch), batch)
        ledger.fold()

    process_batches(stream_df, folder, apply_deduplicated_batch, every)
