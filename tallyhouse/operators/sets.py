"""Unions, per-table row counts and table diffs."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COPIES_PER_BLOCK = 10_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from literals that executors can read without Python workers."""
    columns = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(columns, row, strict=True)) for row in rows])
    parsed = F.from_json(F.lit(rows_json), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union all tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def stack(tables: Mapping[str, DataFrame], label_col: str = "table_name") -> DataFrame:
    """Apply :func:`union_all`, tagging each row with its source table in a leading ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in tables.items()
    )


def distinct_keys(tables: Iterable[DataFrame], key: str) -> DataFrame:
    """Return the distinct non-null ``key`` values across all tables."""
    return (
        union_all(df.select(key) for df in tables)
        .filter(F.col(key).isNotNull())
        .distinct()
    )


def count_rows_per_key(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per non-null ``key`` with its row count in each table, using one shuffle."""
    tagged_keys = stack({name: df.select(key) for name, df in tables.items()}, "_table")
    counts = [F.count_if(F.col("_table") == name).alias(name) for name in tables]
    return tagged_keys.filter(F.col(key).isNotNull()).groupBy(key).agg(*counts)


def count_rows_per_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, including empty ones."""
    return stack(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()}
    )


def occurrences(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Count each distinct row, on ``expected``'s columns, as ``in_actual`` and ``in_expected``.

    Duplicates are pre-aggregated before the single shuffle, and the comparison is null-safe.
    """
    sides = {"in_actual": actual.select(*expected.columns), "in_expected": expected}
    counts = [F.count_if(F.col("_side") == side).alias(side) for side in sides]
    return stack(sides, "_side").groupBy(*expected.columns).agg(*counts)


def diff_rows(actual: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the multiset diff, with ``side`` marking each row as extra or missing in ``actual``."""
    count_diff = F.col("in_actual") - F.col("in_expected")
    mismatches = occurrences(actual, expected).filter(count_diff != 0)
    side = F.when(count_diff > 0, "extra").otherwise("missing")
    return repeat_rows(mismatches, F.abs(count_diff)).select(
        side.alias("side"), *expected.columns
    )


def repeat_rows(df: DataFrame, n_copies: Column) -> DataFrame:
    """Repeat each row ``n_copies`` times, where ``n_copies`` is at least 1.

    Copies are generated in blocks distributed across tasks, so this scales to billions per row.
    """
    offsets = F.sequence(
        F.lit(0), n_copies - 1, F.lit(_COPIES_PER_BLOCK).cast("bigint")
    )
    blocks = df.withColumn("_start", F.explode(offsets)).hint(
        "rebalance", *df.columns, "_start"
    )
    block_size = F.least(n_copies - F.col("_start"), F.lit(_COPIES_PER_BLOCK))
    return blocks.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), block_size))
    ).select(*df.columns)
