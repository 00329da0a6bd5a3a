"""The star schema: seven dimensions and the fact table, built from staged tables.

No masking is applied. The user, card, bank and provider dimensions hold passwords, insurance
numbers, card numbers and security codes in plaintext, so restrict access to their layer.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.keys import surrogate_key
from tallyhouse.functions.money import net_revenue
from tallyhouse.functions.times import calendar_parts
from tallyhouse.models.staging import PII_COLUMNS, STAGING_MODELS, user_load_times
from tallyhouse.operators.joins import left_join_all

# Source tables for ``transaction_facts``, in argument order.
FACT_SOURCES = (
    "subscription_details",
    "user",
    "subscription",
    "credit_card",
    "stripe",
    "bank",
)

FACT_SCHEMA = """transaction_id bigint, user_id string, subscription_id bigint,
    credit_card_id bigint, stripe_id bigint, date_id string, quantity bigint, revenue double,
    discount_amount double, net_revenue double, rating bigint"""


def without_owner(staged: DataFrame) -> DataFrame:
    """Build the bank, card, provider or subscription dimension by dropping ``user_id``."""
    return staged.drop("user_id")


def user_dimension(users: DataFrame) -> DataFrame:
    """Select the PII columns of each user's latest profile."""
    return users.select(*PII_COLUMNS)


def address_dimension(users: DataFrame) -> DataFrame:
    """Return one address per user. Users who share an address produce duplicate keys."""
    return users.select(
        surrogate_key(users, "city", "street_name", "zip_code", "lat", "long").alias(
            "address_id"
        ),
        "city",
        "street_name",
        "street_address",
        "zip_code",
        "state",
        "country",
        "lat",
        "long",
    )


def date_dimension(users: DataFrame) -> DataFrame:
    """Return a key and calendar parts per distinct latest-profile load time, to the second."""
    timestamps = users.select("dt_timestamp").distinct()
    return timestamps.select(
        surrogate_key(timestamps, "dt_timestamp").alias("date_id"),
        *calendar_parts(F.col("dt_timestamp")).values(),
        "dt_timestamp",
    )


def transaction_facts(
    purchases: DataFrame,
    users: DataFrame,
    subscriptions: DataFrame,
    cards: DataFrame,
    registrations: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Join each purchase to every combination of its user's subscription and payment rows.

    Bank accounts add no columns but still fan out the join. The date is the load time of the user's
    latest profile; its key is hashed per user to avoid a join with the date dimension.
    """
    dated_users = users.filter(F.col("dt_timestamp").isNotNull())
    lookups = [
        dated_users.select(
            "user_id", surrogate_key(dated_users, "dt_timestamp").alias("date_id")
        ),
        subscriptions.select("user_id", "subscription_id"),
        cards.select("user_id", "credit_card_id"),
        registrations.select("user_id", "stripe_id"),
        accounts.select("user_id"),
    ]
    return left_join_all(purchases, lookups, "user_id").select(
        F.col("subscription_details_id").alias("transaction_id"),
        "user_id",
        "subscription_id",
        "credit_card_id",
        "stripe_id",
        "date_id",
        "quantity",
        "revenue",
        "discount_amount",
        net_revenue().alias("net_revenue"),
        "rating",
    )


def stage_fact_inputs(raw: Mapping[str, DataFrame]) -> list[DataFrame]:
    """Stage the inputs of :func:`transaction_facts`, keeping only the columns it needs."""
    purchase_table, user_table, *lookup_tables = FACT_SOURCES
    return [
        STAGING_MODELS[purchase_table](raw[purchase_table]),
        user_load_times(raw[user_table]),
        *[
            STAGING_MODELS[table](raw[table]).select("user_id", f"{table}_id")
            for table in lookup_tables
        ],
    ]
