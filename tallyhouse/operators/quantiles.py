"""Exact quantiles for groups that are too large to fit in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.operators.running import following, preceding, with_running_aggregates


def with_cumulative_weight(
    histogram: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Add each group's cumulative weight (``up_to``) and ``total`` weight to a histogram.

    The histogram must have one row per group and non-null value. Aggregate the result by ``keys``
    with :func:`weighted_percentile` or :func:`weighted_median`.
    """
    running_sums = with_running_aggregates(
        histogram,
        keys,
        [value_col],
        _below=preceding(F.sum, weight_col),
        _above=following(F.sum, weight_col),
    )
    cumulative = zero_if_null("_below") + F.col(weight_col)
    return running_sums.select(
        *histogram.columns,
        cumulative.alias("up_to"),
        (cumulative + zero_if_null("_above")).alias("total")
    )


def weighted_percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value whose cumulative weight reaches ``percent`` of the group total."""
    return F.min(
        F.when(F.col("up_to") * 100 >= F.col("total") * percent, F.col(value_col))
    )


def weighted_median(value_col: str) -> Column:
    """Return a group's weighted median, averaging the middle values if there are two."""
    upper_median = F.min(F.when(F.col("up_to") * 2 > F.col("total"), F.col(value_col)))
    return (weighted_percentile(value_col, 50) + upper_median) / 2
