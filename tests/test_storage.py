"""Tests for the warehouse, batch tables, scratch storage and the operational database."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.catalog import catalog
from tallyhouse.schemas import RAW_SCHEMAS
from tallyhouse.session import (
    CHECKPOINT_SETTING,
    materialize,
    releasing,
    get_shared_folder,
)
from tallyhouse.sources import batch_table
from tallyhouse.sources.batch_table import BatchTable
from tests.dirty_data import generate_dirty_tables
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    rows_scanned,
    settings,
    write_tables,
)

SCHEMA = "k string, v int"


def with_injected_failure(df):
    return df.filter(F.raise_error("stopped").isNull())


def test_scratch_tables_use_configured_shared_folder(spark):
    stub_session = SimpleNamespace(conf={CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert get_shared_folder(stub_session) == "hdfs:///shared"
    assert (
        get_shared_folder(spark).removeprefix("file:")
        in materialize(spark.range(3)).inputFiles()[0]
    )


def test_releasing_deletes_only_scratch_tables_in_its_scope(spark):
    outer_df = materialize(spark.range(3))
    with releasing():
        with releasing(keep_last=True):
            temp_df = materialize(outer_df)
            result_df = materialize(temp_df)
            files = [
                Path(df.inputFiles()[0].removeprefix("file:"))
                for df in (temp_df, result_df)
            ]
        assert [file.exists() for file in files] == [False, True]
    assert outer_df.count() == 3 and not files[1].exists()


def test_reads_files_with_mixed_string_and_numeric_schemas(spark, dirty_dir, tmp_path):
    tables = generate_dirty_tables(seed=1)
    data_dir = write_tables(
        tmp_path, **{name: rows[0::3] for name, rows in tables.items()}
    )
    for name, schema in RAW_SCHEMAS.items():
        rows = tables[f"raw_{name}"]
        rows = [
            {key: None if v is None else str(v) for key, v in row.items()}
            for row in rows
        ]
        string_schema = pa.schema(dict.fromkeys(schema.names, pa.string()))
        for part in (1, 2):
            path = tmp_path / f"raw_{name}.parquet" / f"text {part}.parquet"
            pq.write_table(pa.Table.from_pylist(rows[part::3], string_schema), path)
    for name in ("stg_user", "top_subscription_plan", "source_quality_report"):
        assert_matches_definition(catalog()[name](spark, data_dir), dirty_dir, name)


def test_cluster_requires_configured_shared_folder():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=stub_context))


def test_save_overwrites_tables_and_isolates_environments(spark, warehouse):
    warehouse.save(spark.range(5), "numbers", " finance ")
    warehouse.in_environment("prod").save(spark.range(9), "numbers", "finance")
    warehouse.save(spark.range(2).toDF("n"), "numbers", "finance")
    assert (
        spark.table(f"{warehouse.prefix}dev_finance.numbers").select("n").count() == 2
    )
    assert spark.table(f"{warehouse.prefix}prod_finance.numbers").count() == 9


def test_failed_build_leaves_previous_version_readable(spark, dirty_dir, warehouse):
    build = catalog()["stg_bank"]
    name = warehouse.full_name("stg_bank", None)
    expected = build(spark, dirty_dir, warehouse).collect()
    with pytest.raises(PySparkException, match="no number"):
        build(spark, dirty_dir, warehouse, strict=True)
    assert_same_rows(spark.table(name).collect(), expected)
    spark.sql(f"DROP TABLE {name}")
    assert_same_rows(warehouse.table("stg_bank", None).collect(), expected)


def test_self_referencing_overwrite_retains_one_previous_version(spark, warehouse):
    df = spark.range(1)
    for _ in range(4):
        df = warehouse.save(df.union(df), "numbers", None)
    assert df.count() == 16 and len(warehouse.unused_folders("numbers", None)) == 1


def test_views_and_tables_replace_each_other(spark, warehouse):
    name = f"{warehouse.prefix}dev_staging.thing"
    warehouse.save(spark.range(5), "thing", None)
    warehouse.save_view("SELECT 1 AS id", "thing", None)
    assert spark.catalog.getTable(name).tableType == "VIEW"
    warehouse.save(spark.range(3), "thing", None)
    assert spark.table(name).count() == 3


def test_table_is_readable_after_catalog_entry_is_dropped(spark, warehouse):
    warehouse.save(spark.range(5), "numbers", "finance")
    spark.sql(f"DROP TABLE {warehouse.full_name('numbers', 'finance')}")
    assert warehouse.table("numbers", "finance").count() == 5
    with pytest.raises(FileNotFoundError, match="has not been built"):
        warehouse.table("letters", "finance")


def test_unknown_environments_and_unsafe_names_are_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="environment"):
        warehouse.in_environment("test")
    with pytest.raises(ValueError, match="valid name"):
        warehouse.save(spark.range(1), "numbers", "../elsewhere")


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    df = spark.createDataFrame([("a", 1), ("a", 1)], SCHEMA)
    for batch_id in ("first", "first", "second"):
        BatchTable(spark, str(tmp_path), SCHEMA).append(df, batch_id)
    assert BatchTable(spark, str(tmp_path), SCHEMA).read().count() == 4


def test_upserts_replace_all_rows_per_key_across_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "COMPACT_AT", 3)
    table, expected = BatchTable(spark, str(tmp_path), SCHEMA, keys=["k"]), []
    batches = [
        [("a", 1), ("a", 2), (None, 3), ("b", 4)],
        [("a", 5)],
        [(None, 6)],
        [("c", 7)] * 2,
    ]
    for batch_id, rows in enumerate(batches):
        table.upsert(spark.createDataFrame(rows, SCHEMA), str(batch_id))
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert_same_rows(
            BatchTable.open(spark, str(tmp_path)).read().collect(), expected
        )
    assert len(table.parts) == 2
    assert [Path(folder).is_dir() for folder in table.unused_folders()] == [True] * 3


def test_small_batch_avoids_full_table_scan_and_rewrite(spark, tmp_path, monkeypatch):
    def make_df(*rows):
        return spark.createDataFrame(rows, SCHEMA).coalesce(1)

    monkeypatch.setattr(batch_table, "COMPACT_AT", 4)
    table = BatchTable(spark, str(tmp_path), SCHEMA, keys=["k"])
    table.replace(
        spark.range(0, 200_000, 1, 1).selectExpr("string(id) k", "0 v"), "start"
    )
    base_part = table.parts[0]
    table.upsert(make_df(("1", 1), ("2", 1)), "sync#0", appended=make_df(("3", 1)))
    table.upsert(make_df(("2", 2), (None, 2)), "sync#1", appended=make_df(("1", 2)))
    assert table.parts[0] == base_part and len(table.parts) == 3
    assert table.has("sync#0") and not table.has("sync#2")

    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        matched_df = table.matching(make_df(("1", 9), ("2", 9), ("3", 9), (None, 9)))
        assert rows_scanned(matched_df) < 20_000
    assert_same_rows(
        matched_df.collect(),
        [("1", 1), ("1", 2), ("2", 2), ("3", 0), ("3", 1), (None, 2)],
    )


def test_compacts_small_appends_without_rewriting_base_part(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_table, "COMPACT_AT", 3)
    table = BatchTable(spark, str(tmp_path), "id long")
    for batch_id, row_count in enumerate([50_000, 2, 3]):
        table.append(spark.range(row_count, numPartitions=1), f"load#{batch_id}")
        table.fold()
    assert [table.scan([part]).count() for part in table.parts] == [50_000, 5]
    assert table.has("load#1")


def test_appended_rows_preserve_existing_rows_and_can_be_overwritten(spark, tmp_path):
    def make_df(*rows):
        return spark.createDataFrame(rows, SCHEMA)

    table = BatchTable(spark, str(tmp_path), SCHEMA, keys=["k"])
    table.replace(make_df(("a", 1), ("b", 2), ("c", 3)), "first")
    table.upsert(make_df(("a", 4)), "second", appended=make_df(("b", 5), ("c", 6)))
    table.upsert(make_df(("b", 7)), "third", appended=make_df(("a", 8)))
    assert_same_rows(
        table.read().collect(), [("a", 4), ("a", 8), ("b", 7), ("c", 3), ("c", 6)]
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    BatchTable(spark, str(tmp_path), SCHEMA).replace(df, "first")
    with pytest.raises(PySparkException, match="stopped"):
        BatchTable(spark, str(tmp_path), SCHEMA).replace(
            with_injected_failure(df), "second"
        )
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    assert table.read().collect() == [("a", 1)] and not table.has("second")


def test_concurrent_writer_is_rejected(spark, tmp_path):
    df = spark.createDataFrame([("a", 1)], SCHEMA)
    first_writer, second_writer = [
        BatchTable(spark, str(tmp_path), SCHEMA) for _ in range(2)
    ]
    first_writer.append(df, "first")
    with pytest.raises(FileExistsError):
        second_writer.append(df, "second")
