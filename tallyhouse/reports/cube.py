"""A cube of the finance measures over plan, status and payment method."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models import marts
from tallyhouse.models.staging import stage_subscription
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.skew import HotKeys, find_hot_keys
from tallyhouse.session import materialize
from tallyhouse.sources.raw import read_raw_tables

DIMENSIONS = ("plan", "status", "payment_method")


def finance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the mart measures and exact user counts for every cell of the cube.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for plan, 2 for status and 1 for
    payment method.
    """
    raw = read_raw_tables(spark, data_dir, marts.MART_SOURCES)
    subscriptions = stage_subscription(raw["subscription"])
    subscription_counts = subscriptions.groupBy("subscription_id", *DIMENSIONS).count()
    totals = marts.fact_totals(raw)
    if hot := find_hot_keys(
        subscriptions.dropna(subset=["subscription_id"]), ["subscription_id"]
    ):
        partials = _partial_totals_with_hot_ids(
            materialize(totals), subscription_counts, hot
        )
    else:
        partials = _aggregate_per_cell(
            totals, subscription_counts, "user_id"
        ).withColumn("users", F.lit(1))
    cells = partials.groupBy("rolled_up", *DIMENSIONS)
    return cells.agg(F.sum("users").alias("users"), *marts.sum_measures()).select(
        "rolled_up",
        *DIMENSIONS,
        "facts",
        "users",
        marts.total_net_revenue(),
        marts.avg_discount_amount(),
        F.try_divide("rating_sum", "ratings").alias("avg_rating"),
    )


def _aggregate_per_cell(
    totals: DataFrame,
    subscription_counts: DataFrame,
    *keys: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join fact totals to subscriptions and sum the measures by ``keys`` and cube cell.

    Rows are pre-aggregated and repartitioned by ``keys`` before being exploded into eight cells
    each, so the exploded rows are never shuffled.
    """
    joined = marts.scale_by_fan_out(
        skew_join(totals, subscription_counts, "subscription_id", hot=hot), ["count"]
    )
    sums = joined.groupBy(*keys, *DIMENSIONS).agg(*marts.sum_measures())
    exploded = sums.repartition(*keys).select(
        *keys, *marts.MEASURES, F.inline(_cube_cells())
    )
    return exploded.groupBy(*keys, "rolled_up", *DIMENSIONS).agg(*marts.sum_measures())


def _partial_totals_with_hot_ids(
    totals: DataFrame, subscription_counts: DataFrame, hot: HotKeys
) -> DataFrame:
    """Compute additive per-cell totals and ``users`` when many users share a subscription id.

    A hot id covers nearly every cell, so its users are aggregated as one group. A user's anchor is
    their highest hot id. To avoid double counting, their other ids add to ``users`` only in cells
    that the anchor does not cover.
    """
    anchor = F.max("subscription_id").alias("anchor")
    anchors = totals.filter(hot.is_hot()).groupBy("user_id").agg(anchor)
    with_anchor = skew_join(totals, anchors, "user_id", "left")
    is_anchor = F.col("subscription_id").eqNullSafe(F.col("anchor"))

    anchor_groups = with_anchor.filter(is_anchor).groupBy("subscription_id", "anchor")
    anchor_groups = anchor_groups.agg(
        F.count_distinct("user_id").alias("users"), *marts.sum_measures()
    )
    anchor_totals = materialize(
        _aggregate_per_cell(anchor_groups, subscription_counts, "anchor", "users")
    )

    cell_keys = ["anchor", "rolled_up", *DIMENSIONS]
    other_totals = _aggregate_per_cell(
        with_anchor.filter(~is_anchor),
        subscription_counts,
        "user_id",
        "anchor",
        hot=hot,
    )
    other_totals = other_totals.groupBy(*cell_keys).agg(
        F.count("*").alias("users"), *marts.sum_measures()
    )
    anchor_cells = anchor_totals.select(*cell_keys, F.lit(True).alias("is_counted"))
    flagged = skew_join(other_totals, anchor_cells, cell_keys, "left", nulls_match=True)
    uncounted_users = F.when(F.col("is_counted"), 0).otherwise(F.col("users"))
    return anchor_totals.unionByName(
        flagged.withColumn("users", uncounted_users).drop("is_counted")
    )


def _cube_cells() -> Column:
    """Build an array of the eight cube cells that a row belongs to, one per grouping set."""
    cells = []
    for grouping_id, rollup_mask in enumerate(
        product([False, True], repeat=len(DIMENSIONS))
    ):
        values = [
            F.when(F.lit(not rolled_up), F.col(d)).alias(d)
            for d, rolled_up in zip(DIMENSIONS, rollup_mask)
        ]
        cells.append(
            F.struct(F.lit(grouping_id).cast("bigint").alias("rolled_up"), *values)
        )
    return F.array(*cells)
