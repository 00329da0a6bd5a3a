"""Column profiling of the raw tables and drift detection between stored and newly synced rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.sets import union_all, stack
from tallyhouse.schemas import SOURCE_TABLES, SUBSCRIPTION_ATTRIBUTES
from tallyhouse.session import materialize
from tallyhouse.sources.raw import read_raw, read_deduplicated_feed

_VALUE_FIELD_BY_TYPE = {"bigint": "whole", "double": "real", "string": "text"}


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the six raw tables."""
    return profile_columns(
        {f"raw_{t}": read_raw(spark, data_dir, t) for t in SOURCE_TABLES}
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts and min/max statistics per column; all must be bigint, double or string.

    Value frequencies for all columns take one scan per table and one shuffle. The statistics are
    derived from those frequencies, so a frequent value costs no more than a rare one.
    """
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    spark = next(iter(tables.values())).sparkSession

    def unpivot_table(table: str) -> DataFrame:
        cells = [
            _cell(i, name, dtype)
            for i, (t, name, dtype) in enumerate(columns)
            if t == table
        ]
        return tables[table].select(F.inline(F.array(*cells)))

    value_counts = (
        union_all(map(unpivot_table, tables))
        .groupBy("column", *_VALUE_FIELD_BY_TYPE.values())
        .count()
    )
    # Add a zero count per column so that the columns of empty tables still appear in the profile.
    zero_counts = spark.range(len(columns), numPartitions=1).selectExpr(
        "id AS column", "0 AS count"
    )

    frequency = F.col("count")
    numeric_value = F.coalesce(F.col("whole").cast("double"), "real")
    has_value = numeric_value.isNotNull() | F.col("text").isNotNull()
    profile = (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column")
        .agg(
            F.sum(frequency).alias("row_count"),
            zero_if_null(F.sum(F.when(~has_value, frequency))).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            zero_if_null(F.max(F.when(has_value, frequency))).alias("top_count"),
            F.min(numeric_value).alias("min_number"),
            F.max(numeric_value).alias("max_number"),
            F.min(F.length("text")).cast("bigint").alias("min_length"),
            F.max(F.length("text")).cast("bigint").alias("max_length"),
        )
    )
    column_index = F.col("column").cast("int")
    table_name = F.lit([table for table, _, _ in columns])[column_index].alias(
        "table_name"
    )
    column_name = F.lit([name for _, name, _ in columns])[column_index].alias(
        "column_name"
    )
    return profile.select(table_name, column_name, "*").drop("column")


def subscription_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the plan, status and term distributions of new and stored subscriptions."""
    old_df = read_raw(spark, data_dir, "subscription")
    new_df = read_deduplicated_feed(spark, data_dir, "subscription")
    return value_drift(old_df, new_df, SUBSCRIPTION_ATTRIBUTES)


def value_drift(
    old_df: DataFrame, new_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each value's old and new share, with its column's total variation ``distance``."""
    combined = stack(
        {"old": old_df.select(*columns), "new": new_df.select(*columns)}, "side"
    )
    counts = materialize(
        combined.unpivot("side", list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            *[
                F.count_if(F.col("side") == side).alias(f"{side}_rows")
                for side in ("old", "new")
            ]
        )
    )
    # Every row is counted once per column, so any one column gives the row counts of both inputs.
    first_column_counts = counts.filter(F.col("column_name") == columns[0])
    old_total, new_total = first_column_counts.agg(
        F.sum("old_rows"), F.sum("new_rows")
    ).first()
    shares = counts.withColumns(
        {
            "old_share": F.try_divide("old_rows", F.lit(old_total or 0)),
            "new_share": F.try_divide("new_rows", F.lit(new_total or 0)),
        }
    )
    distance = F.sum(F.abs(F.col("old_share") - F.col("new_share"))) / 2
    distances = shares.groupBy("column_name").agg(distance.alias("distance"))
    return skew_join(shares, distances, "column_name")


def _cell(column_index: int, name: str, dtype: str) -> Column:
    """Build a struct of a column's index and value, with the value in the field for its type."""
    if dtype not in _VALUE_FIELD_BY_TYPE:
        raise TypeError(
            f"Column {name} has type {dtype}; cast it to one of {list(_VALUE_FIELD_BY_TYPE)}"
        )
    value_fields = [
        (F.col(name) if field_type == dtype else F.lit(None).cast(field_type)).alias(
            field_name
        )
        for field_type, field_name in _VALUE_FIELD_BY_TYPE.items()
    ]
    return F.struct(F.lit(column_index).alias("column"), *value_fields)
