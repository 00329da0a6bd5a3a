"""Linear models as column expressions, so that scoring runs in Spark's generated code."""

from collections.abc import Iterable, Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.schemas import ACCEPTED_VALUES, PURCHASE_RANGES


def linear_combination(
    feature_cols: Sequence[str], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Return the weighted sum of ``feature_cols`` plus the intercept."""
    terms = [
        f"{float(weight)!r}D * `{name}`"
        for name, weight in zip(feature_cols, weights, strict=True)
    ]
    return F.expr(" + ".join([f"{float(intercept)!r}D", *terms]))


def with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble ``feature_cols`` into a ``features`` vector column for Spark ML estimators."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def one_hot_encode(column: str) -> dict[str, Column]:
    """Return a binary indicator per accepted value of a column; other values encode as all zeros."""
    return {
        f"{column}_{index}": F.col(column).eqNullSafe(value).cast("double")
        for index, value in enumerate(ACCEPTED_VALUES[column])
    }


def plausible(measure: str) -> Column:
    """Return a purchase measure if it is within the application's valid range, otherwise null."""
    return F.when(F.col(measure).between(*PURCHASE_RANGES[measure]), F.col(measure))
