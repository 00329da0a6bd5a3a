"""Daily signup forecasting with a linear trend and weekly seasonality."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.models.users import signups
from tallyhouse.session import materialize
from tallyhouse.sources.raw import read_raw

# Half-life of the exponential decay applied to observation weights in the fit.
HALF_LIFE_DAYS = 120
# Minimum history needed to separate a trend from weekly seasonality.
MIN_TREND_DAYS = 28


def signup_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = date(2025, 3, 3),
    horizon: int = 28,
) -> DataFrame:
    """Fit on signups through ``cutoff`` and return daily forecasts and actuals after it."""
    offset = (
        F.datediff(F.to_date("first_seen"), F.lit(cutoff))
        .cast("bigint")
        .alias("offset")
    )
    signups_df = signups(read_raw(spark, data_dir, "user")).dropna()
    daily_df = materialize(signups_df.groupBy(offset).agg(F.count("*").alias("actual")))
    return forecast_counts(daily_df, horizon).select(
        F.date_add(F.lit(cutoff), F.col("offset").cast("int")).alias("day"),
        "actual",
        "forecast",
    )


def forecast_counts(daily_df: DataFrame, horizon: int) -> DataFrame:
    """Forecast daily counts for ``offset`` 1 to ``horizon`` from the history through offset 0.

    ``daily_df`` holds an ``actual`` count per offset; missing days are filled with 0. The model is
    a linear trend with multiplicative weekday seasonality, both weighted towards recent days.
    """
    spark = daily_df.sparkSession
    offset = F.col("offset")

    def fill_missing_days(first_offset: int, last_offset: int) -> DataFrame:
        calendar_df = spark.range(first_offset, last_offset + 1).toDF("offset")
        return calendar_df.join(daily_df, "offset", "left").withColumn(
            "actual", zero_if_null("actual")
        )

    start_offset = min(daily_df.agg(F.min(offset)).first()[0] or 0, 0)
    weight = F.pow(2.0, offset / HALF_LIFE_DAYS)
    weekday = F.pmod(offset, F.lit(7)).cast("int")
    terms = [
        F.lit(1),
        offset,
        offset * offset,
        F.col("actual"),
        F.col("actual") * offset,
    ]
    moments_df = (
        fill_missing_days(start_offset, 0)
        .groupBy(weekday)
        .agg(*[F.sum(weight * term) for term in terms])
    )
    moments = np.zeros((7, len(terms)))
    for weekday_index, *sums in moments_df.collect():
        moments[weekday_index] = sums

    level, slope, seasonal_factors = _fit_seasonal_trend(
        moments, with_trend=1 - start_offset >= MIN_TREND_DAYS
    )
    forecast = F.greatest(
        (level + slope * offset) * F.lit(seasonal_factors)[weekday], F.lit(0.0)
    )
    return fill_missing_days(1, horizon).withColumn("forecast", forecast)


def _fit_seasonal_trend(
    moments: np.ndarray, with_trend: bool
) -> tuple[float, float, list[float]]:
    """Fit level, slope and seasonal factors from per-weekday weighted sums of 1, t, t*t, y, y*t."""
    sum_w, sum_t, sum_tt, sum_y, sum_yt = moments.sum(axis=0)
    if not with_trend:
        return float(sum_y / sum_w), 0.0, [1.0] * 7
    level, slope = np.linalg.solve([[sum_w, sum_t], [sum_t, sum_tt]], [sum_y, sum_yt])
    expected = np.maximum(level * moments[:, 0] + slope * moments[:, 1], 0)
    # Add-one smoothing keeps a factor close to 1 when signups are sparse.
    seasonal_factors = (moments[:, 3] + 1) / (expected + 1)
    return float(level), float(slope), seasonal_factors.tolist()
