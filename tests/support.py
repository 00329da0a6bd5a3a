"""Test helpers for writing small datasets and comparing results with their SQL definitions."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tallyhouse.definitions import get_sql_definition
from tallyhouse.schemas import FEED_SCHEMAS, LANDING_SCHEMA, RAW_SCHEMAS
from tallyhouse.session import start_session

SCHEMAS = {
    **{f"raw_{name}": schema for name, schema in RAW_SCHEMAS.items()},
    **{f"feed_{name}": schema for name, schema in FEED_SCHEMAS.items()},
    "landing_lines": LANDING_SCHEMA,
}

_SPARK_TYPES = {"VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def create_local_session(temp_dir: Path) -> SparkSession:
    """Create a local session in a daylight saving time zone to expose time zone dependencies."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
    }
    spark = start_session("tallyhouse-tests", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def write_file(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write one Parquet file with the table's schema, filling missing columns with null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table])), path
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all tables to ``folder`` and return its path. Unspecified tables are empty."""
    for table in SCHEMAS:
        write_file(
            folder / f"{table}.parquet" / "first.parquet", table, tables.pop(table, [])
        )
    assert not tables, f"Unknown tables {list(tables)}"
    return str(folder)


def run_sql(folder: str, sql: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query over ``folder`` and return its columns (with Spark types) and rows."""
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.sql(sql)
        dtypes = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, dtypes, strict=True)), result.fetchall()


def assert_matches_sql(df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL query."""
    columns, rows = run_sql(folder, sql)
    assert df.dtypes == columns
    assert_same_rows(df.collect(), rows)


def assert_matches_definition(df: DataFrame, folder: str, name: str) -> None:
    """Assert that the DataFrame matches the named SQL definition run over ``folder``."""
    assert_matches_sql(df, folder, get_sql_definition(name))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert all(map(_values_match, got, wanted)) and len(got) == len(
            wanted
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the session configuration, restoring it on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty output partition."""
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def rows_scanned(df: DataFrame) -> int:
    """Count the rows output by file scans. The plan must not be adaptive."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "Scan" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def rows_shuffled(df: DataFrame) -> int:
    """Count the rows written by shuffles. The plan must not be adaptive or already executed."""
    df.collect()
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        nodes += map(node.children().apply, range(node.children().size()))
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
    return total


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact = [repr(value) for value in row if not isinstance(value, float)]
        return (
            exact,
            [value for value in row if isinstance(value, float)],
            [v is None for v in row],
        )

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted
