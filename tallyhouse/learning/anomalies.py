"""Multivariate anomaly detection for user accounts."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.learning.linear import linear_combination, plausible
from tallyhouse.models.users import drop_null_user_ids
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.sets import union_all
from tallyhouse.schemas import PURCHASE_RANGES, LOAD_TIMESTAMP_COLUMN
from tallyhouse.session import materialize
from tallyhouse.sources.raw import read_raw_tables

# Per-user distinct counts, as feature name -> (table, *columns).
_DISTINCT_COUNT_FEATURES = {
    "cards": ("credit_card", "credit_card_number"),
    "registered_cards": ("stripe", "valid_card"),
    "bank_accounts": ("bank", "iban"),
    "profile_versions": ("user", LOAD_TIMESTAMP_COLUMN),
    "addresses": ("user", "street_address", "city", "country"),
    "emails": ("user", "email"),
    "subscription_changes": ("subscription", "id"),
    "payment_methods": ("subscription", "payment_method"),
}
_SHAREABLE_FEATURES = ("cards", "bank_accounts")

# Added to every variance so that a near-constant feature cannot dominate the score.
_VARIANCE_FLOOR = 0.01


def build_account_features(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one row of log-scaled features per user in any table; unknown amounts are null."""

    def hash_values(feature: str) -> DataFrame:
        table, *columns = _DISTINCT_COUNT_FEATURES[feature]
        value_hash = F.when(
            F.concat_ws("", *columns) != "", F.xxhash64(*columns)
        ).alias("value")
        return drop_null_user_ids(raw_tables[table]).select(
            "user_id", F.lit(feature).alias("trait"), value_hash
        )

    instruments_df = materialize(
        union_all(map(hash_values, _SHAREABLE_FEATURES)).dropna().distinct()
    )
    co_holders_df = instruments_df.groupBy("trait", "value").agg(
        (F.count("*") - 1).alias("co_holders")
    )
    shared_df = salted_join(
        instruments_df,
        co_holders_df.filter(F.col("co_holders") > 0),
        ["trait", "value"],
    )
    count_exprs = [
        F.count(F.when(F.col("trait") == name, F.col("value"))).alias(name)
        for name in _DISTINCT_COUNT_FEATURES
    ]
    distinct_counts_df = (
        union_all(map(hash_values, _DISTINCT_COUNT_FEATURES))
        .distinct()
        .unionByName(
            shared_df.select("user_id", "co_holders"), allowMissingColumns=True
        )
        .groupBy("user_id")
        .agg(*count_exprs, F.max("co_holders").alias("co_holders"))
    )

    out_of_range = [
        ~F.col(name).between(*bounds) for name, bounds in PURCHASE_RANGES.items()
    ]
    purchase_stats_df = (
        drop_null_user_ids(raw_tables["subscription_details"])
        .groupBy("user_id")
        .agg(
            F.count("*").alias("purchases"),
            F.avg(plausible("revenue")).alias("usual_revenue"),
            F.max(F.abs("revenue")).alias("largest_revenue"),
            F.avg(plausible("quantity")).alias("usual_quantity"),
            F.avg(plausible("discount_amount")).alias("usual_discount"),
            F.count_if(F.col("revenue") < F.col("discount_amount")).alias(
                "purchases_at_a_loss"
            ),
            F.count_if(F.greatest(*out_of_range)).alias("purchases_out_of_range"),
        )
    )
    users_df = distinct_counts_df.join(purchase_stats_df, "user_id", "full")
    users_df = users_df.fillna(
        0, [name for name, data_type in users_df.dtypes if data_type == "bigint"]
    )
    return users_df.select(
        "user_id", *[F.log1p(name).alias(name) for name in users_df.columns[1:]]
    )


def with_anomaly_score(df: DataFrame, key_col: str) -> DataFrame:
    """Score each row by the Mahalanobis distance of its non-key columns from their means.

    Nulls are imputed with the mean. The distance accounts for correlated features: a high card
    count is normal with a matching registration count, but anomalous without one. ``main_reason``
    names the column that contributes most to the score.
    """
    feature_cols = [name for name in df.columns if name != key_col]
    means = df.agg(*map(F.avg, feature_cols)).first()
    centred_df = df.withColumns(
        {
            name: zero_if_null(F.col(name) - mean)
            for name, mean in zip(feature_cols, means)
        }
    )
    precision = np.linalg.inv(
        _covariance(centred_df, feature_cols)
        + _VARIANCE_FLOOR * np.eye(len(feature_cols))
    )
    weighted_deviations = F.array(
        *[linear_combination(feature_cols, weights) for weights in precision]
    )
    contributions = F.zip_with(
        F.array(*feature_cols), weighted_deviations, lambda x, y: x * y
    )
    squared_distance = F.aggregate("parts", F.lit(0.0), lambda acc, x: acc + x)
    top_feature_position = F.array_position("parts", F.array_max("parts")).cast("int")
    return centred_df.withColumn("parts", contributions).select(
        key_col,
        F.sqrt(F.greatest(squared_distance, F.lit(0.0))).alias("anomaly_score"),
        F.element_at(F.lit(feature_cols), top_feature_position).alias("main_reason"),
    )


def account_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-user anomaly scores for fraud review from purchases, cards and changes."""
    features_df = materialize(build_account_features(read_raw_tables(spark, data_dir)))
    return with_anomaly_score(features_df, "user_id")


def _covariance(centred_df: DataFrame, columns: Sequence[str]) -> np.ndarray:
    """Compute the covariance matrix of centred columns in one aggregation; zeros if empty."""
    exploded_df = centred_df.select(
        *columns, F.posexplode(F.array(*columns)).alias("_row", "_value")
    )
    covariance_df = exploded_df.groupBy("_row").agg(
        *[F.avg(F.col("_value") * F.col(name)) for name in columns]
    )
    covariance = np.zeros((len(columns), len(columns)))
    for row_index, *values in covariance_df.collect():
        covariance[row_index] = values
    return covariance
