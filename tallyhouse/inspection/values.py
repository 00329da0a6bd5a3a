"""Queries that apply each of the build's column conversions and show it alongside its input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import times
from tallyhouse.functions.json_text import json_object
from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.money import net_revenue
from tallyhouse.functions.numbers import parse_float, parse_integer
from tallyhouse.functions.text import split_expiry, format_expiry
from tallyhouse.schemas import LOAD_TIMESTAMP_COLUMN
from tallyhouse.sources.raw import (
    loaded_at,
    read_deliveries,
    read_landing_lines,
    read_raw,
)


def parsed_account_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw bank account number with the integer that staging parses from it."""
    parsed = parse_integer(F.col("account_number")).alias("parsed")
    return read_raw(spark, data_dir, "bank").select("id", "account_number", parsed)


def parsed_landed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the revenue and discount of each landed purchase line as doubles, quoted or not."""
    lines_df = read_landing_lines(spark, data_dir).filter(
        F.col("table_name") == "subscription_details"
    )
    amounts = [
        parse_float(F.col("fields")[name]).alias(name)
        for name in ("revenue", "discount_amount")
    ]
    return lines_df.withColumn("fields", json_object(F.col("line_text"))).select(
        "line_id", *amounts
    )


def parsed_text_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bank row's load timestamp as a raw string and as a parsed timestamp."""
    return _read_timestamps(spark, data_dir, "bank")


def parsed_epoch_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's load timestamp as epoch seconds and as a parsed timestamp."""
    return _read_timestamps(spark, data_dir, "user")


def write_times_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each synced subscription row's write time as a string, like its load timestamp."""
    write_time = times.format_timestamp(F.col("written_at")).alias("written")
    return read_deliveries(spark, data_dir, "subscription").select(
        "record_id", LOAD_TIMESTAMP_COLUMN, write_time
    )


def write_times_as_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each synced profile's write time to epoch seconds, like its load timestamp."""
    write_time = times.to_epoch(F.col("written_at")).alias("written")
    return read_deliveries(spark, data_dir, "user").select(
        "record_id", LOAD_TIMESTAMP_COLUMN, write_time
    )


def subscription_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash each subscription row's user and id into a surrogate key to resolve id collisions."""
    df = read_raw(spark, data_dir, "subscription")
    return df.select(
        "user_id", "id", surrogate_key(df, "user_id", "id").alias("row_key")
    )


def purchase_net_revenues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each purchase's revenue, discount and net revenue."""
    purchases_df = read_raw(spark, data_dir, "subscription_details")
    return purchases_df.select(
        "id", "revenue", "discount_amount", net_revenue().alias("net_revenue")
    )


def card_expiry_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each card's expiry date into the year and month sent to the payment provider."""
    year, month = split_expiry(F.col("credit_card_expiry_date"))
    cards_df = read_raw(spark, data_dir, "credit_card")
    return cards_df.select(
        "id", "credit_card_expiry_date", year.alias("year"), month.alias("month")
    )


def provider_expiry_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each provider registration's year and month as a card expiry date."""
    expiry = format_expiry(F.col("year"), F.col("month")).alias("expiry")
    return read_raw(spark, data_dir, "stripe").select("id", "year", "month", expiry)


def profiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profile loads by hour of the day (0 to 23)."""
    return _count_profiles_by(spark, data_dir, "hour")


def profiles_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profile loads by day of the month."""
    return _count_profiles_by(spark, data_dir, "day_of_month")


def profiles_by_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profile loads by ISO weekday (Monday = 1, Sunday = 7)."""
    return _count_profiles_by(spark, data_dir, "day_of_week")


def profiles_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profile loads by ISO week of the year."""
    return _count_profiles_by(spark, data_dir, "week")


def profiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profile loads by month of the year."""
    return _count_profiles_by(spark, data_dir, "month")


def profiles_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profile loads by quarter of the year."""
    return _count_profiles_by(spark, data_dir, "quarter")


def profiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count profile loads by calendar year."""
    return _count_profiles_by(spark, data_dir, "year")


def _read_timestamps(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_raw(spark, data_dir, table).select(
        "id", LOAD_TIMESTAMP_COLUMN, loaded_at(table).alias("loaded_at")
    )


def _count_profiles_by(spark: SparkSession, data_dir: str, date_part: str) -> DataFrame:
    period = times.calendar_parts(F.col("loaded_at"))[date_part]
    return (
        _read_timestamps(spark, data_dir, "user")
        .groupBy(period)
        .agg(F.count("*").alias("profiles"))
    )
