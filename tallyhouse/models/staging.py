"""Staging models that rename and cast source columns to the warehouse schema.

Numbers may arrive as strings. Unparseable values become null, or fail the job if ``strict`` is set.
Only user profiles are deduplicated; all other tables keep every row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import as_float, as_integer
from tallyhouse.functions.times import from_epoch
from tallyhouse.operators.selection import get_latest_rows
from tallyhouse.schemas import LOAD_TIMESTAMP_COLUMN, SUBSCRIPTION_ATTRIBUTES

PII_COLUMNS = (
    "user_id",
    "password",
    "first_name",
    "last_name",
    "username",
    "email",
    "avatar",
    "gender",
    "phone_number",
    "social_insurance_number",
    "date_of_birth",
    "role",
)


def stage_bank(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Stage bank accounts, casting account and routing numbers to integers."""
    return raw.select(
        as_integer(raw, "id", strict).alias("bank_id"),
        "user_id",
        as_integer(raw, "account_number", strict),
        "iban",
        "bank_name",
        as_integer(raw, "routing_number", strict),
        "swift_bic",
    )


def stage_credit_card(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Stage credit cards, keeping the card number and expiry date as strings."""
    return raw.select(
        as_integer(raw, "id", strict).alias("credit_card_id"),
        "user_id",
        "credit_card_number",
        "credit_card_expiry_date",
        "credit_card_type",
    )


def stage_stripe(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Stage Stripe registrations, casting security codes to integers and dropping card details."""
    return raw.select(
        as_integer(raw, "id", strict).alias("stripe_id"),
        "user_id",
        "token",
        as_integer(raw, "ccv", strict),
        as_integer(raw, "ccv_amex", strict),
    )


def stage_subscription(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Stage current and historical subscriptions."""
    subscription_id = as_integer(raw, "id", strict).alias("subscription_id")
    return raw.select(subscription_id, "user_id", *SUBSCRIPTION_ATTRIBUTES)


def stage_subscription_details(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Stage purchases, casting amounts, quantities and ratings to numeric types."""
    return raw.select(
        as_integer(raw, "id", strict).alias("subscription_details_id"),
        "user_id",
        as_float(raw, "revenue", strict),
        as_integer(raw, "quantity", strict),
        as_float(raw, "discount_amount", strict),
        as_integer(raw, "rating", strict),
    )


def stage_user(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Stage each user's latest profile, casting the zip code, coordinates and load time."""
    return get_latest_profiles(profile_versions(raw, strict))


def profile_versions(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Return all profile versions, with the same columns as :func:`stage_user`."""
    return raw.select(
        *PII_COLUMNS,
        "city",
        "street_name",
        "street_address",
        as_integer(raw, "zip_code", strict),
        "state",
        "country",
        as_float(raw, "lat", strict),
        as_float(raw, "lng", strict).alias("long"),
        _parse_load_time(raw, strict),
    )


def get_latest_profiles(versions: DataFrame) -> DataFrame:
    """Return each user's latest profile. Null timestamps rank first; ties pick the smallest row."""
    return get_latest_rows(versions, ["user_id"], "dt_timestamp")


def stage_user_columns(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the given ``columns`` of :func:`stage_user`, reading only the columns they depend on.

    Ties are broken in column order, so columns after the last requested one can safely be pruned.
    """
    versions = profile_versions(raw)
    tiebreakers = [name for name in versions.columns if name != "dt_timestamp"]
    last_index = max(
        tiebreakers.index(name) for name in ("user_id", *columns) if name in tiebreakers
    )
    return get_latest_profiles(
        versions.select(*tiebreakers[: last_index + 1], "dt_timestamp")
    ).select(*columns)


def user_load_times(raw: DataFrame) -> DataFrame:
    """Compute the ``user_id`` and ``dt_timestamp`` of :func:`stage_user` with a hash aggregate."""
    has_no_nulls = F.count("dt_timestamp") == F.count("*")
    latest = F.when(has_no_nulls, F.max("dt_timestamp")).alias("dt_timestamp")
    return raw.select("user_id", _parse_load_time(raw)).groupBy("user_id").agg(latest)


def _parse_load_time(raw: DataFrame, strict: bool = False) -> Column:
    return from_epoch(as_integer(raw, LOAD_TIMESTAMP_COLUMN, strict)).alias(
        "dt_timestamp"
    )


STAGING_MODELS = {
    "bank": stage_bank,
    "credit_card": stage_credit_card,
    "stripe": stage_stripe,
    "subscription": stage_subscription,
    "subscription_details": stage_subscription_details,
    "user": stage_user,
}
