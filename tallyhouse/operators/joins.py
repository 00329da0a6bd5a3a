"""Equi-joins that distribute hot keys across many tasks."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.sets import stack
from tallyhouse.operators.skew import (
    SALT,
    HotKeys,
    find_hot_keys,
    hot_key_rows,
    compute_salt_counts,
)
from tallyhouse.session import get_shuffle_partitions

# Spark sizes tasks by their input, so keys with a higher join fan-out are repartitioned explicitly.
_LOW_FAN_OUT_THRESHOLD = 4


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join whose skewed partitions AQE can always split.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was just
    aggregated by the join key does not, so the usual "aggregate, then join back" sends a hot key to
    one task. Adding the key's hash to the join condition forces a new shuffle on that side. An
    inner join can then be split on either side, and the other join types on the left. Spark still
    broadcasts a side that it measures to be small.

    Known ``hot`` keys on the left are also salted, regardless of Spark's skew thresholds.
    """
    keys = _as_list(on)
    if any(dict(left.dtypes)[key] != dict(right.dtypes)[key] for key in keys):
        raise TypeError(
            f"{keys} must have the same types on both sides, or their hashes differ"
        )
    if hot:
        left, right, keys = hot.salted(left), hot.replicated(right), [*keys, SALT]

    right_keys = {key: f"_right_{key}" for key in keys}
    key_conditions = [
        (
            F.col(key).eqNullSafe(F.col(right_key))
            if nulls_match
            else F.col(key) == F.col(right_key)
        )
        for key, right_key in right_keys.items()
    ]
    hash_condition = F.xxhash64(*keys) == F.xxhash64(*right_keys.values())
    joined = left.join(
        right.withColumnsRenamed(right_keys), [hash_condition, *key_conditions], how
    )
    return joined.drop(SALT, *right_keys.values())


def salted_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Detect hot keys, then run :func:`skew_join`. Intended for a materialized ``left``."""
    return skew_join(
        left, right, on, how, nulls_match, find_hot_keys(left, _as_list(on))
    )


def left_join_all(df: DataFrame, lookups: Sequence[DataFrame], key: str) -> DataFrame:
    """Left-join ``df`` to every lookup on ``key``; rows with multiple matches fan out.

    Hot keys are detected by output size, the product of a key's row counts in all tables. The joins
    share one partitioning, by key and salt, so the large table is shuffled at most once. Only hot
    keys with a high fan-out are repartitioned before each join.
    """
    lookups = [lookup.filter(F.col(key).isNotNull()) for lookup in lookups]
    counts_by_hash = _find_hot_join_keys([df, *lookups], key)
    high_fan_out = {
        h: counts
        for h, counts in counts_by_hash.items()
        if math.prod(counts[1:]) > _LOW_FAN_OUT_THRESHOLD
    }
    low_fan_out_sizes = {
        h: math.prod(counts)
        for h, counts in counts_by_hash.items()
        if h not in high_fan_out
    }
    hot = (
        HotKeys([key], compute_salt_counts(df.sparkSession, low_fan_out_sizes))
        if low_fan_out_sizes
        else None
    )
    if not high_fan_out:
        return _join_sequentially(df, lookups, key, hot)

    is_high_fan_out = HotKeys([key], dict.fromkeys(high_fan_out, 1)).is_hot()
    regular_df, *regular_lookups = [
        table.filter(~is_high_fan_out) for table in (df, *lookups)
    ]
    fan_out_df = df.filter(is_high_fan_out)
    for step, lookup in enumerate(lookups, start=1):
        sizes = {
            h: (math.prod(counts[:step]), counts[step])
            for h, counts in high_fan_out.items()
        }
        fan_out_df = _grid_salted_join(
            fan_out_df, lookup.filter(is_high_fan_out), key, sizes
        )
    return _join_sequentially(regular_df, regular_lookups, key, hot).unionByName(
        fan_out_df
    )


def _find_hot_join_keys(tables: Sequence[DataFrame], key: str) -> dict[int, list[int]]:
    """Return per-table row counts (at least 1), by hash, for the keys with the largest join output.

    As in :func:`find_hot_keys`, the number of keys is capped at the number of shuffle partitions.
    """
    spark = tables[0].sparkSession
    indices = range(len(tables))
    hashes = stack(
        {i: tables[i].select(F.xxhash64(key).alias("hash")) for i in indices}, "side"
    )
    counts = [F.greatest(F.count_if(F.col("side") == i), F.lit(1)) for i in indices]
    output_size = math.prod(counts, start=F.lit(1.0)).alias("output")
    key_sizes = hashes.groupBy("hash").agg(
        F.array(*counts).alias("counts"), output_size
    )
    top_keys = key_sizes.filter(F.col("output") > hot_key_rows(spark)).orderBy(
        F.desc("output")
    )
    return {
        row.hash: row.counts for row in top_keys.take(get_shuffle_partitions(spark))
    }


def _join_sequentially(
    df: DataFrame, lookups: Sequence[DataFrame], key: str, hot: HotKeys | None
) -> DataFrame:
    keys = [key]
    if hot:
        df = hot.salted(df)
        lookups = [*map(hot.replicated, lookups)]
        keys = [key, SALT]
    for lookup in lookups:
        df = df.join(lookup, keys, "left")
    return df.drop(SALT)


def _grid_salted_join(
    left: DataFrame, right: DataFrame, key: str, sizes: Mapping[int, tuple[int, int]]
) -> DataFrame:
    """Left-join with a 2D salt grid per key, sized from the key's left and right row counts."""
    spark = left.sparkSession
    cell_counts = compute_salt_counts(
        spark, {h: math.prod(counts) for h, counts in sizes.items()}, per_task=32
    )
    left_salt_counts, right_salt_counts = {}, {}
    for key_hash, (n_left, n_right) in sizes.items():
        balanced_count = 2 ** max(
            round(math.log2(cell_counts[key_hash] * n_left / n_right) / 2), 0
        )
        left_salt_counts[key_hash] = min(balanced_count, cell_counts[key_hash])
        if left_salt_counts[key_hash] < cell_counts[key_hash]:
            right_salt_counts[key_hash] = (
                cell_counts[key_hash] // left_salt_counts[key_hash]
            )
    left_hot = HotKeys([key], left_salt_counts, "_across")
    right_hot = HotKeys([key], right_salt_counts, "_down")
    cell_id = F.expr("shiftleft(bigint(_across), 32) + _down")
    n_partitions = get_shuffle_partitions(spark)

    def partition_by_cell(
        df: DataFrame, this_side: HotKeys, other_side: HotKeys
    ) -> DataFrame:
        # Repartition first so that even exact duplicates get different salts.
        salted = other_side.replicated(
            this_side.salted(df.repartition(n_partitions))
        ).withColumn("_cell", cell_id)
        return salted.drop(this_side.salt, other_side.salt).repartition(
            n_partitions, key, "_cell"
        )

    salted_right = partition_by_cell(right, right_hot, left_hot).withColumn(
        "_matched", F.lit(True)
    )
    joined = partition_by_cell(left, left_hot, right_hot).join(
        salted_right, [key, "_cell"], "left"
    )
    # A key salted on the right always has matches, so drop unmatched rows caused by an empty cell.
    return joined.filter(F.col("_matched") | ~right_hot.is_hot()).drop(
        "_matched", "_cell"
    )


def _as_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
