"""Tests for incremental processing, restart recovery and idempotent reruns."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.catalog import catalog
from tallyhouse.models import star
from tallyhouse.plans import purge
from tallyhouse.plans.daily import daily_warehouse_run
from tallyhouse.plans.incremental import incremental_fact_refresh
from tallyhouse.plans.landing import (
    QUARANTINE,
    land_lines,
    load_landed,
    load_source_batches,
    get_target_tables,
)
from tallyhouse.plans.refresh import RefreshError, refresh_warehouse
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.files import Folder
from tallyhouse.sources.raw import read_landing_lines, read_raw, write_raw_tables
from tallyhouse.sources.warehouse import FINANCE
from tallyhouse.streaming.feeds import RecordLedger, process_batches, read_feed_stream
from tallyhouse.streaming.purchases import stream_plan_revenue, stream_revenue_windows
from tests.dirty_data import generate_dirty_tables
from tests.support import assert_matches_definition, write_file, write_tables

QUERIES = catalog()
FEED_JOBS = [
    name for name in QUERIES if name.startswith(("stream_", "incremental_", "merge_"))
]


class Stopped(Exception):
    pass


def inject_commit_failures(monkeypatch):
    """Fail every other commit, alternating between just before and just after it takes effect."""
    original_add, call_counter = Folder.add, count()

    def flaky_add(self, name, document):
        phase = next(call_counter) % 4
        if phase != 1:
            original_add(self, name, document)
        if phase in (1, 3):
            raise Stopped

    monkeypatch.setattr(Folder, "add", flaky_add)


def retry_until_success(job):
    for _ in range(40):
        try:
            return job()
        except (Stopped, StreamingQueryException) as error:
            assert isinstance(error, Stopped) or "Stopped" in str(error)
    pytest.fail("The job makes no progress")


def test_late_purchase_merges_bursts_at_gap_boundary(spark, tmp_path):
    def make_purchases(*hours):
        return [
            {
                "record_id": hour,
                "user_id": "a",
                "written_at": datetime(2025, 4, 1, hour),
            }
            for hour in hours
        ]

    def collect_bursts():
        rows = QUERIES["stream_purchase_bursts"](
            spark, data_dir, str(tmp_path / "state")
        ).collect()
        return sorted(
            (row.first_at.hour, row.last_at.hour, row.purchases) for row in rows
        )

    feed = "feed_subscription_details"
    data_dir = write_tables(
        tmp_path / "data", **{feed: make_purchases(0, 1, 2, 8, 9, 10)}
    )
    assert collect_bursts() == [(0, 2, 3), (8, 10, 3)]
    write_file(tmp_path / f"data/{feed}.parquet/late.parquet", feed, make_purchases(5))
    assert collect_bursts() == [(0, 10, 7)]


def test_streamed_purchases_update_stored_marts(spark, dirty_dir, warehouse):
    result_df = stream_plan_revenue(spark, dirty_dir, warehouse=warehouse)
    stored_df = warehouse.table("top_subscription_plan", FINANCE)
    assert dict(stored_df.collect()) == dict(
        result_df.select(stored_df.columns).collect()
    )


def test_checkpoint_loss_does_not_skip_or_duplicate_records(spark, tmp_path):
    records = generate_dirty_tables(seed=1)["feed_user"]
    data_dir = write_tables(tmp_path / "data", feed_user=records[:20])
    stream_df = read_feed_stream(spark, data_dir, "user")
    ledger = RecordLedger(spark, str(tmp_path / "state"), stream_df.schema)
    process_batches(stream_df, str(tmp_path / "lost"), ledger.admit)
    write_file(
        tmp_path / "data/feed_user.parquet/later.parquet", "feed_user", records[20:]
    )
    process_batches(stream_df, str(tmp_path / "new"), ledger.admit)
    stored_ids = [row.record_id for row in ledger.records().collect()]
    assert sorted(stored_ids) == sorted({record["record_id"] for record in records})


def test_running_stream_ingests_new_files(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data")
    state_dir = str(tmp_path / "state")
    purchase = {"record_id": 1, "written_at": datetime(2025, 4, 1), "quantity": 5}

    def wait_for_units(expected):
        for _ in range(300):
            with suppress(FileNotFoundError):
                windows_df = BatchTable.open(
                    spark, f"{state_dir}/revenue_windows/windows"
                ).read()
                if [row.units for row in windows_df.collect()] == expected:
                    return
            time.sleep(0.2)
        pytest.fail(f"The stored units never became {expected}")

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_revenue_windows, spark, data_dir, state_dir, "200 milliseconds"
        )
        try:
            wait_for_units([])
            temp_file = tmp_path / "data/feed_subscription_details.parquet/_draft"
            write_file(temp_file, "feed_subscription_details", [purchase])
            temp_file.rename(temp_file.with_name("later.parquet"))
            wait_for_units([5])
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert future.result().first().units == 5


def test_landing_load_is_idempotent_across_commit_failures(
    spark, dirty_dir, tmp_path, monkeypatch
):
    landing_dir = str(tmp_path / "landing")
    target_dir = str(tmp_path / "target")
    land_lines(
        read_landing_lines(spark, dirty_dir).filter("line_id < 150"), landing_dir
    )
    with monkeypatch.context() as patch:
        inject_commit_failures(patch)
        retry_until_success(lambda: load_landed(spark, landing_dir, target_dir))
    report_df = load_source_batches(spark, dirty_dir, landing_dir, target_dir)
    assert_matches_definition(report_df, dirty_dir, "load_source_batches")

    row_counts = {
        name: table.read().count()
        for name, table in get_target_tables(spark, target_dir).items()
    }
    appended_counts = dict(report_df.groupBy("table_name").sum("appended").collect())
    assert row_counts.pop(QUARANTINE) == 200 - sum(appended_counts.values())
    assert row_counts == {name: appended_counts[name] for name in row_counts}


def test_load_casts_records_to_declared_schema(spark, tmp_path):
    text = '{"id":"12","user_id":7,"revenue":"1.5e1","quantity":null,"Rating":5,"extra":{}}'
    line = {
        "line_id": 1,
        "batch_at": datetime(2025, 5, 1),
        "table_name": "subscription_details",
    }
    data_dir = write_tables(
        tmp_path / "data", landing_lines=[line | {"line_text": text}]
    )
    load_source_batches(spark, data_dir, target=str(tmp_path / "target"))
    loaded_df = read_raw(spark, str(tmp_path / "target"), "subscription_details")
    assert loaded_df.collect() == [(12, "7", 15.0, None, None, None)]


def test_load_preserves_numeric_text_and_rejects_non_finite_values(spark, tmp_path):
    records = [
        ("bank", '{"account_number":1234567890.5,"user_id":1.10,"iban":1e3}'),
        (
            "bank",
            '{"account_number":{"a":[0.10, "1.0"]},"user_id":1.1,"iban":"\\"2.50, "}',
        ),
        ("subscription_details", '{"revenue":1e999}'),
        ("subscription_details", '{"revenue":"1e999"}'),
    ]
    lines = [
        dict(
            line_id=line_id,
            batch_at=datetime(2025, 5, 1),
            table_name=table,
            line_text=text,
        )
        for line_id, (table, text) in enumerate(records)
    ]
    data_dir = write_tables(tmp_path / "data", landing_lines=lines)
    target_dir = str(tmp_path / "target")
    report_df = load_source_batches(spark, data_dir, target=target_dir).orderBy(
        "table_name"
    )
    assert report_df["appended", "bad_type", "users"].collect() == [
        (2, 0, 2),
        (0, 2, 0),
    ]
    loaded_df = read_raw(spark, target_dir, "bank")
    assert sorted(loaded_df["account_number", "user_id", "iban"].collect()) == [
        ("1234567890.5", "1.10", "1e3"),
        ('{"a":[0.10,"1.0"]}', "1.1", '"2.50, '),
    ]


def inject_fact_build_failures(monkeypatch, failures):
    original_build = star.transaction_facts
    attempts = count(1)

    def flaky_build(*inputs):
        if next(attempts) <= failures:
            raise Stopped
        return original_build(*inputs)

    monkeypatch.setattr(star, "transaction_facts", flaky_build)


def test_rerun_recovers_from_failed_refresh(
    spark, dirty_dir, empty_dir, warehouse, monkeypatch
):
    inject_fact_build_failures(monkeypatch, failures=1)
    with pytest.raises(RefreshError):
        refresh_warehouse(spark, empty_dir, warehouse)
    result_df = refresh_warehouse(spark, dirty_dir, warehouse)
    assert_matches_definition(result_df, dirty_dir, "refresh_warehouse")


def test_daily_run_is_incremental_and_atomic(spark, tmp_path, warehouse, monkeypatch):
    sync_metadata = {
        "written_at": datetime(2025, 4, 1),
        "synced_at": datetime(2025, 4, 1, 19),
    }
    purchase = {"user_id": "a", "revenue": 10.0, "discount_amount": 0.0}
    feed = "feed_subscription_details"
    records = [
        sync_metadata | purchase | {"record_id": record_id} for record_id in (1, 2)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        raw_subscription=[{"id": 1, "user_id": "a", "plan": "Gold"}],
        raw_subscription_details=[purchase],
        feed_subscription_details=records[:1],
    )

    def run_and_get_revenue(day):
        return daily_warehouse_run(
            spark, data_dir, warehouse, date(2025, 4, day)
        ).first()[1]

    assert run_and_get_revenue(1) == 20
    write_file(tmp_path / f"data/{feed}.parquet/later.parquet", feed, records)
    assert [run_and_get_revenue(1), run_and_get_revenue(2)] == [20, 30]

    failing_df = spark.range(1).filter("raise_error('stopped') IS NULL")
    monkeypatch.setattr(star, "transaction_facts", lambda *inputs: failing_df)
    with pytest.raises(RefreshError):
        run_and_get_revenue(3)
    assert (
        spark.table(warehouse.full_name("int_transactions", "intermediate")).count()
        == 3
    )
    assert (
        spark.table(warehouse.full_name("top_subscription_plan", FINANCE)).first()[1]
        == 30
    )


@pytest.mark.parametrize("other_cutoff", [[], [datetime(2000, 1, 1)]])
def test_interrupted_purge_resumes_with_same_users(
    spark, dirty_dir, tmp_path, monkeypatch, other_cutoff
):
    call_counter = count(1)

    def fail_after_deleting_cancellations(tables, folder, mode):
        if next(call_counter) == 3:
            partial_tables = {
                "subscription": tables["subscription"],
                "bank": tables["bank"].limit(0),
            }
            write_raw_tables(partial_tables, folder, mode)
            raise Stopped
        write_raw_tables(tables, folder, mode)

    monkeypatch.setattr(purge, "write_raw_tables", fail_after_deleting_cancellations)
    with pytest.raises(Stopped):
        purge.purge_cancelled_users(spark, dirty_dir, str(tmp_path))
    report_df = purge.purge_cancelled_users(
        spark, dirty_dir, str(tmp_path), *other_cutoff
    )
    if other_cutoff:
        assert report_df.filter("rows_deleted > 0").isEmpty()
        report_df = purge.Purge(
            spark, str(tmp_path), "00000001", *other_cutoff
        ).report()
    assert_matches_definition(report_df, dirty_dir, "purge_cancelled_users")


def test_each_purge_removes_its_users_from_all_files(spark, tmp_path):
    cancelled = {"status": "Cancelled", "dt_current_timestamp": "2024-01-01 00:00:00"}
    data_dir = write_tables(
        tmp_path / "data",
        raw_subscription=[cancelled | {"user_id": "gone"}],
        raw_bank=[
            {"user_id": "gone", "iban": "erased"},
            {"user_id": "other", "iban": "kept"},
        ],
    )
    purge.purge_cancelled_users(spark, data_dir, str(tmp_path / "copy"))
    late_file = tmp_path / "copy/raw_subscription.parquet/part-late.parquet"
    write_file(late_file, "raw_subscription", [cancelled | {"user_id": "late"}])
    report_df = purge.purge_cancelled_users(spark, data_dir, str(tmp_path / "copy"))
    assert report_df.filter("rows_deleted > 0").collect() == [
        ("raw_subscription", 1, 1, 1, 0)
    ]
    files = [str(path) for path in (tmp_path / "copy").rglob("part-*.parquet")]
    remaining_df = (
        spark.read.schema("user_id string, iban string")
        .parquet(*files)
        .dropna(how="all")
    )
    assert set(remaining_df.collect()) == {("other", "kept")}
