"""Tests for the data dictionary and raw layer compaction."""

from collections import Counter
from datetime import datetime

import pytest

from tallyhouse.plans import compaction
from tallyhouse.plans.dictionary import document_warehouse
from tallyhouse.quality.declared import STAR_KEYS
from tallyhouse.schemas import FEED_SCHEMAS, TABLE_DESCRIPTIONS
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.raw import read_deliveries
from tallyhouse.streaming.feeds import read_feed_stream
from tests.dirty_data import generate_dirty_tables
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    write_file,
    write_tables,
)


def test_data_dictionary_is_correct_after_rebuild(
    spark, dirty_dir, empty_dir, warehouse
):
    assert (
        document_warehouse(spark, empty_dir, warehouse).filter("row_count = 0").count()
        == 116
    )
    dictionary_df = document_warehouse(spark, dirty_dir, warehouse)
    tables_df = dictionary_df.select("layer", "table_name", "row_count").distinct()
    assert_matches_definition(tables_df, dirty_dir, "refresh_warehouse")
    rows = dictionary_df.collect()
    assert {
        row.table_name: row.column_name for row in rows if row.declared_key
    } == STAR_KEYS
    assert {row.table_name: row.description for row in rows} == TABLE_DESCRIPTIONS
    assert ("int_date", "dt_timestamp", 9, "timestamp_ntz") in [
        row[1:5] for row in rows
    ]


def test_compaction_preserves_rows_and_limits_file_count_and_size(spark, tmp_path):
    deliveries = generate_dirty_tables(seed=1)["feed_user"]
    deliveries += deliveries[:1] * 30
    data_dir = write_tables(tmp_path / "data", feed_user=deliveries)
    report_rows = compaction.compact_raw_layer(
        spark, data_dir, str(tmp_path), max_rows=7
    ).collect()

    daily_counts = Counter(row["written_at"].date() for row in deliveries)
    assert {row.written_date: row.rows_after for row in report_rows} == daily_counts
    for row in report_rows:
        syncs = {
            r["synced_at"]
            for r in deliveries
            if r["written_at"].date() == row.written_date
        }
        assert (row.syncs, row.rows_before, row.differing_rows) == (
            len(syncs),
            row.rows_after,
            0,
        )
        assert 1 <= row.files / -(-row.rows_after // 7) < 2
    stored_df = BatchTable.open(spark, str(tmp_path / "deliveries/feed_user")).read()
    assert_same_rows(
        stored_df.collect(), read_deliveries(spark, data_dir, "user").collect()
    )
    row_counts = Counter(
        stored_df.selectExpr("input_file_name()", "date(written_at)").collect()
    )
    assert (
        len(row_counts) == len({file for file, _ in row_counts})
        and max(row_counts.values()) <= 7
    )


def test_compaction_rejects_lossy_rewrite_and_skips_unchanged_dates(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(tmp_path / "data")
    table = BatchTable(spark, str(tmp_path / "table"), FEED_SCHEMAS["user"])

    def ingest_sync(sync_day, *written_days):
        delivery = {"record_id": sync_day, "synced_at": datetime(2025, 4, sync_day, 19)}
        rows = [
            delivery | {"written_at": datetime(2025, 4, day)} for day in written_days
        ]
        write_file(
            tmp_path / f"data/feed_user.parquet/{sync_day}.parquet", "feed_user", rows
        )
        compaction.append_daily_syncs(read_feed_stream(spark, data_dir, "user"), table)

    ingest_sync(2, 1, 2)
    compaction.compact_by_day(table)
    first_day_part = table.parts[0]
    ingest_sync(3, 2, 3)
    with monkeypatch.context() as patch, pytest.raises(compaction.CompactionError):
        rewrite = compaction._rewrite
        patch.setattr(
            compaction,
            "_rewrite",
            lambda target, df, n: rewrite(target, df.limit(1), n),
        )
        compaction.compact_by_day(table)
    report_df = compaction.compact_table(spark, table.path).orderBy("written_date")
    assert report_df["rows_after", "syncs", "files"].collect() == [
        (1, 1, 1),
        (2, 2, 1),
        (1, 1, 1),
    ]
    assert BatchTable.open(spark, table.path).parts[0] == first_day_part
