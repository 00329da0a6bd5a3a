"""Tests for RecordLedger deduplication and compaction across batches."""

from datetime import datetime

from pyspark.sql.types import StructType

from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.streaming import feeds
from tallyhouse.streaming.feeds import RecordLedger


def test_batches_are_deduplicated_and_compacted_by_day(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(feeds, "COMPACT_AT", 2)
    schema = StructType.fromDDL("record_id bigint, written_at timestamp_ntz")

    def ingest(batch_id, ids):
        """Ingest a batch as a restarted job and return the new IDs. A record's day is ID // 10."""
        df = spark.createDataFrame(
            [(i, datetime(2025, 4, i // 10)) for i in ids], schema
        )
        ledger = RecordLedger(spark, str(tmp_path), schema)
        new_rows = ledger.admit(df.coalesce(1), f"sync#{batch_id}").collect()
        ledger.fold()
        return sorted(row.record_id for row in new_rows)

    def open_table():
        return BatchTable.open(spark, f"{tmp_path}/records")

    assert [ingest(0, [10, 20]), ingest(1, []), ingest(2, [20, 21])] == [
        [10, 20],
        [],
        [21],
    ]
    first_day_part = open_table().parts[0]
    assert [ingest(3, [22]), ingest(4, [20, 23])] == [[22], [23]]
    assert len(open_table().parts) == 3 and first_day_part in open_table().parts

    # Replay an interrupted batch after compaction, then ingest duplicates of compacted records.
    assert [ingest(4, [20, 23]), ingest(5, [10, 11, 21])] == [[23], [11]]
    assert sorted(row.record_id for row in open_table().read().collect()) == [
        10,
        11,
        20,
        21,
        22,
        23,
    ]
