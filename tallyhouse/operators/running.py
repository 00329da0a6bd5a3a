"""Running sums, minima and maxima over ordered groups of any size.

A window function sends a whole group to one task. To avoid that, a hot group (or the whole table if
there are no keys) is split into consecutive ranges. Each range gets its own window, whose result is
combined with the totals of the other ranges, one row per range. Ranks, lags, leads and as-of joins
can all be built on this.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.skew import find_hot_keys, hot_key_rows
from tallyhouse.session import materialize

Aggregate = Callable[[Column | str], Column]

# How to combine a range's local result with the carry-over from other ranges.
_COMBINERS = {
    F.sum: lambda local, carry: F.coalesce(local + carry, local, carry),
    F.min: F.least,
    F.max: F.greatest,
}


@dataclass(frozen=True)
class RunningAggregate:
    """``F.sum``, ``F.min`` or ``F.max`` of a value over the rows before or after the current one."""

    aggregate: Aggregate
    value: Column | str
    looks_back: bool

    def frame(self, keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
        """Return the window spec. Forward frames reverse the sort to keep the cost linear."""
        direction = F.asc if self.looks_back else F.desc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order_by))
        return window.rowsBetween(Window.unboundedPreceding, -1)


def preceding(aggregate: Aggregate, value: Column | str) -> RunningAggregate:
    """Define an aggregate over the group's preceding rows; null if they have no non-null value."""
    return RunningAggregate(aggregate, value, looks_back=True)


def following(aggregate: Aggregate, value: Column | str) -> RunningAggregate:
    """Define an aggregate over the group's following rows; null if they have no non-null value."""
    return RunningAggregate(aggregate, value, looks_back=False)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **measures: RunningAggregate,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted by ``order_by``.

    The sort is ascending with nulls first. Ties are ordered nondeterministically, so aggregate tied
    rows beforehand or end ``order_by`` with a unique id.
    """
    if not keys:
        single_group = df.withColumn("_all", F.lit(True))
        return _aggregate_across_ranges(
            single_group, ["_all"], order_by, measures
        ).drop("_all")
    hot = find_hot_keys(df, keys)
    if hot is None:
        return _aggregate_over_window(df, keys, order_by, measures)
    regular_df = _aggregate_over_window(
        df.filter(~hot.is_hot()), keys, order_by, measures
    )
    return regular_df.unionByName(
        _aggregate_across_ranges(df.filter(hot.is_hot()), keys, order_by, measures)
    )


def _aggregate_over_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, RunningAggregate],
) -> DataFrame:
    return df.withColumns(
        {
            name: measure.aggregate(measure.value).over(measure.frame(keys, order_by))
            for name, measure in measures.items()
        }
    )


def _aggregate_across_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    measures: dict[str, RunningAggregate],
) -> DataFrame:
    # Give the sorted rows increasing ids and bucket them into ranges. The ids depend on sampled
    # partition bounds, so materialize them to ensure that both consumers see the same values.
    rows_per_range = hot_key_rows(df.sparkSession)
    range_id = F.expr(f"monotonically_increasing_id() DIV {rows_per_range}")
    bucketed = materialize(df.orderBy(*keys, *order_by).withColumn("_range", range_id))
    range_keys = [*keys, "_range"]

    carry_cols = {name: f"_far_{name}" for name in measures}
    range_totals = bucketed.groupBy(*range_keys).agg(
        *[
            measure.aggregate(measure.value).alias(carry_cols[name])
            for name, measure in measures.items()
        ]
    )
    carry_measures = {
        carry_cols[name]: replace(measure, value=carry_cols[name])
        for name, measure in measures.items()
    }
    carry_df = _aggregate_over_window(
        range_totals, keys, ["_range"], carry_measures
    ).withColumn("_is_carry", F.lit(True))

    # Append each range's carry-over as an extra row to avoid a join.
    unioned = bucketed.unionByName(carry_df, allowMissingColumns=True)
    # Sorted rows compress so well that Spark would otherwise coalesce them into too few partitions.
    n_partitions = max(
        len(bucketed.inputFiles()), df.sparkSession.sparkContext.defaultParallelism
    )
    unioned = unioned.repartition(n_partitions, *range_keys)
    carry_exprs = {
        column: F.max(column).over(Window.partitionBy(*range_keys))
        for column in carry_cols.values()
    }
    with_carry = unioned.withColumns(carry_exprs).filter(F.col("_is_carry").isNull())
    combined_cols = [
        _COMBINERS[measure.aggregate](F.col(name), F.col(carry_cols[name])).alias(name)
        for name, measure in measures.items()
    ]
    return _aggregate_over_window(with_carry, range_keys, order_by, measures).select(
        *df.columns, *combined_cols
    )
