"""Predict the rating that a buyer will give a purchase."""

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import clamp, zero_if_null
from tallyhouse.learning.linear import (
    linear_combination,
    plausible,
    with_feature_vector,
)
from tallyhouse.models.users import current_subscriptions, drop_null_user_ids
from tallyhouse.operators.joins import skew_join
from tallyhouse.schemas import PURCHASE_RANGES
from tallyhouse.session import materialize
from tallyhouse.sources.raw import read_raw, read_deduplicated_feed

# Shrinkage strength: the sample size at which a plan's or user's own mean gets half the weight.
_PLAN_PRIOR_USERS = 20
_USER_PRIOR_RATINGS = 1


@dataclass(frozen=True)
class RatingModel:
    """Models a rating as a baseline from purchase amounts plus a per-user bias (``leniency``)."""

    baseline: Column
    users: DataFrame

    @classmethod
    def fit(cls, purchases: DataFrame, subscriptions: DataFrame) -> "RatingModel":
        """Fit the model on purchases with a valid rating.

        The baseline is a ridge regression. A user's bias is their mean residual, shrunk towards
        their plan's bias. Shrinkage is stronger for users with fewer ratings.
        """
        rated = purchases.filter(plausible("rating").isNotNull()).withColumns(
            _build_features()
        )
        baseline = _fit_baseline(rated)
        residuals = (
            drop_null_user_ids(rated)
            .groupBy("user_id")
            .agg(
                F.sum(F.col("rating") - baseline).alias("excess"),
                F.count("*").alias("ratings"),
            )
        )
        users = materialize(
            residuals.join(current_subscriptions(subscriptions), "user_id", "full")
        )
        mean_residual_sum = F.sum(F.col("excess") / F.col("ratings"))
        plan_biases = users.groupBy("plan").agg(
            zero_if_null(
                mean_residual_sum / (F.count("ratings") + _PLAN_PRIOR_USERS)
            ).alias("usual")
        )
        user_bias = (zero_if_null("excess") + _USER_PRIOR_RATINGS * F.col("usual")) / (
            zero_if_null("ratings") + _USER_PRIOR_RATINGS
        )
        with_plan_bias = skew_join(users, plan_biases, "plan", nulls_match=True)
        return cls(
            baseline, with_plan_bias.select("user_id", user_bias.alias("leniency"))
        )

    def predict(self, purchases: DataFrame) -> DataFrame:
        """Add a non-null ``predicted_rating`` from 1 to 5, ignoring any existing rating."""
        with_features = skew_join(purchases, self.users, "user_id", "left").withColumns(
            _build_features()
        )
        predicted = clamp(
            self.baseline + zero_if_null("leniency"), *PURCHASE_RANGES["rating"]
        )
        return with_features.select(
            *purchases.columns, predicted.alias("predicted_rating")
        )


def rating_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the stored purchases and predict a rating for every newly synced purchase."""
    model = RatingModel.fit(
        read_raw(spark, data_dir, "subscription_details"),
        read_raw(spark, data_dir, "subscription"),
    )
    predictions = model.predict(
        read_deduplicated_feed(spark, data_dir, "subscription_details")
    )
    return predictions.select("record_id", "user_id", "rating", "predicted_rating")


def _build_features() -> dict[str, Column]:
    """Build amount features and missing-value indicators; null or out-of-range amounts become 0."""
    amounts = {
        "discount": plausible("discount_amount"),
        "log_revenue": F.log(plausible("revenue")),
        "log_quantity": F.log(plausible("quantity")),
    }
    features = {name: zero_if_null(amount) for name, amount in amounts.items()}
    return features | {
        f"no_{name}": amount.isNull().cast("double") for name, amount in amounts.items()
    }


def _fit_baseline(rated: DataFrame) -> Column:
    min_rating, max_rating = rated.agg(F.min("rating"), F.max("rating")).first()
    if min_rating == max_rating:
        return F.lit(float(min_rating or sum(PURCHASE_RANGES["rating"]) / 2))
    feature_cols = list(_build_features())
    regression = LinearRegression(labelCol="rating", solver="normal", regParam=0.01)
    model = regression.fit(with_feature_vector(rated, feature_cols))
    return linear_combination(
        feature_cols, model.coefficients.toArray(), model.intercept
    )
