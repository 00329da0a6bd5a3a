"""Operators that select one row per key.

They aggregate over structs instead of using a ranking window, so each task emits one candidate per
key and a key's versions, however many, are never all shuffled to one task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import seconds_between
from tallyhouse.operators.joins import skew_join


def min_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the minimum tuple of the ``order_by`` columns per key; nulls sort lowest."""
    return _extreme_per_key(F.min, df, keys, order_by)


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum tuple of the ``order_by`` columns per key; nulls sort lowest."""
    return _extreme_per_key(F.max, df, keys, order_by)


def get_latest_rows(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Return the row with the latest ``time_col`` per key, treating a null timestamp as latest.

    Ties go to the smallest row, compared column by column, so input order never matters.
    """
    age = seconds_between(F.col(time_col), F.lit("1970-01-01").cast("timestamp_ntz"))
    non_key_cols = [name for name in df.columns if name not in keys]
    latest = min_per_key(df.withColumn("_age", age), keys, ["_age", *non_key_cols])
    return latest.select(*df.columns)


def first_by(
    value_col: str, order_by: Sequence[str], condition: Column | None = None
) -> Column:
    """Aggregate to the first ``value_col``, sorted by ``order_by`` then by value, nulls last."""
    sort_fields = [
        field
        for name in (*order_by, value_col)
        for field in (F.isnull(name), F.col(name))
    ]
    sort_key = F.struct(*sort_fields)
    return F.min(sort_key if condition is None else F.when(condition, sort_key))[
        value_col
    ].alias(value_col)


def with_first_match(
    df: DataFrame, lookup: DataFrame, key: str, value_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Add ``value_col`` from each row's first match in ``lookup``, or null if there is no match."""
    return skew_join(
        df, lookup.groupBy(key).agg(first_by(value_col, order_by)), key, "left"
    )


def sort_newest_first(df: DataFrame, time_col: str, *tiebreakers: str) -> DataFrame:
    """Sort by ``time_col`` descending, nulls first; ``tiebreakers`` reduce skew from equal times."""
    return df.orderBy(F.desc_nulls_first(time_col), *tiebreakers)


def _extreme_per_key(
    aggregate: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    aggregated = df.groupBy(*keys).agg(aggregate(F.struct(*order_by)).alias("_chosen"))
    return aggregated.select(*keys, "_chosen.*")
