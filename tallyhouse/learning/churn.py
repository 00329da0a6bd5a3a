"""Churn model that estimates the probability that a subscriber has cancelled."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.learning.linear import (
    one_hot_encode,
    linear_combination,
    plausible,
    with_feature_vector,
)
from tallyhouse.models.users import drop_null_user_ids
from tallyhouse.schemas import LOAD_TIMESTAMP_COLUMN
from tallyhouse.session import run_in_parallel, materialize
from tallyhouse.sources.raw import read_raw

_CATEGORICAL_COLUMNS = ("plan", "payment_method", "subscription_term", "payment_term")
_AMOUNT_COLUMNS = ("revenue", "quantity", "discount_amount")
_NEUTRAL_RATING = 3


def build_churn_features(
    subscriptions_df: DataFrame, purchases_df: DataFrame
) -> DataFrame:
    """Build one row per subscriber with ``user_id``, the ``cancelled`` label and numeric features.

    Features come from the first subscription and the purchase history. Statuses and later
    subscriptions are excluded to prevent label leakage.
    """
    latest_status = F.max(F.struct(LOAD_TIMESTAMP_COLUMN, "id", "plan", "status"))[
        "status"
    ]
    subscribers_df = (
        drop_null_user_ids(subscriptions_df)
        .groupBy("user_id")
        .agg(
            latest_status.eqNullSafe("Cancelled").alias("cancelled"),
            F.min(F.struct(LOAD_TIMESTAMP_COLUMN, "id", *_CATEGORICAL_COLUMNS)).alias(
                "first"
            ),
        )
        .select("user_id", "cancelled", "first.*")
    )
    purchase_stats_df = purchases_df.groupBy("user_id").agg(
        F.count("*").alias("purchases"),
        F.count(plausible("rating")).alias("ratings"),
        F.sum(plausible("rating") - _NEUTRAL_RATING).alias("approval"),
        *[F.avg(plausible(name)).alias(name) for name in _AMOUNT_COLUMNS],
    )
    # Smooth with one neutral pseudo-rating so that a single real rating is not overweighted.
    prior_weight = 1 / (zero_if_null("ratings") + 1)
    features = {"mood": zero_if_null("approval") * prior_weight, "doubt": prior_weight}
    for name in ("purchases", *_AMOUNT_COLUMNS):
        features[f"log_{name}"] = F.log1p(zero_if_null(name))
    for categorical_col in _CATEGORICAL_COLUMNS:
        features.update(one_hot_encode(categorical_col))
    joined_df = subscribers_df.join(purchase_stats_df, "user_id", "left")
    return joined_df.withColumns(features).select("user_id", "cancelled", *features)


def cross_fitted_scores(
    df: DataFrame, key_col: str, label_col: str, folds: int
) -> DataFrame:
    """Compute an out-of-fold logistic regression ``score`` for each row.

    All columns except ``key_col`` and the boolean ``label_col`` are features. Rows are assigned to
    folds by hashing the key.
    """
    feature_cols = [name for name in df.columns if name not in (key_col, label_col)]
    df = materialize(df.withColumn("fold", F.pmod(F.xxhash64(key_col), F.lit(folds))))
    class_counts = df.groupBy("fold", label_col).count().collect()
    vectors_df = with_feature_vector(df, feature_cols).withColumn(
        "label", F.col(label_col).cast("double")
    )

    def score_fold(fold: int) -> Column:
        train_counts = [row for row in class_counts if row["fold"] != fold]
        n_train = sum(row["count"] for row in train_counts)
        n_positive = sum(row["count"] for row in train_counts if row[label_col])
        if n_positive in (0, n_train):
            return F.lit((n_positive + 1) / (n_train + 2))
        # Regularization acts as a fixed prior, so it weakens as the training set grows.
        estimator = LogisticRegression(regParam=10 / n_train, maxIter=50, tol=1e-4)
        model = estimator.fit(vectors_df.filter(F.col("fold") != fold))
        return 1 / (
            1
            + F.exp(
                -linear_combination(
                    feature_cols, model.coefficients.toArray(), model.intercept
                )
            )
        )

    fold_scores = run_in_parallel(df.sparkSession, score_fold, range(folds))
    score = F.coalesce(
        *[F.when(F.col("fold") == fold, expr) for fold, expr in fold_scores.items()]
    )
    return df.select(key_col, label_col, score.alias("score"))


def churn_scores(spark: SparkSession, data_dir: str, folds: int = 4) -> DataFrame:
    """Estimate each subscriber's probability of having cancelled, using out-of-fold predictions."""
    features_df = build_churn_features(
        read_raw(spark, data_dir, "subscription"),
        read_raw(spark, data_dir, "subscription_details"),
    )
    return cross_fitted_scores(features_df, "user_id", "cancelled", folds)
