"""The 29 checks declared on the raw tables and the 16 on the keys of the star schema."""

from tallyhouse.quality.checks import (
    AcceptedValues,
    Check,
    NotNull,
    Relationship,
    Unique,
)
from tallyhouse.schemas import ACCEPTED_VALUES, RAW_SCHEMAS, SOURCE_TABLES

_USER_CHILD_TABLES = [f"raw_{table}" for table in SOURCE_TABLES if table != "user"]

SOURCE_CHECKS: tuple[Check, ...] = (
    *[NotNull(f"raw_{table}", "id") for table in SOURCE_TABLES],
    NotNull("raw_user", "user_id"),
    Unique("raw_user", "user_id"),
    *[Unique(table, "id") for table in _USER_CHILD_TABLES],
    *[
        Relationship(table, "user_id", "raw_user", "user_id")
        for table in _USER_CHILD_TABLES
    ],
    Relationship("raw_user", "credit_card_id", "raw_credit_card", "id"),
    Relationship("raw_user", "subscription_id", "raw_subscription", "id"),
    Relationship("raw_stripe", "valid_card", "raw_credit_card", "credit_card_number"),
    *[
        AcceptedValues(f"raw_{table}", column, ACCEPTED_VALUES[column])
        for table, schema in RAW_SCHEMAS.items()
        for column in schema.names
        if column in ACCEPTED_VALUES
    ],
)

STAR_KEYS = {
    "int_address": "address_id",
    "int_bank": "bank_id",
    "int_credit_card": "credit_card_id",
    "int_date": "date_id",
    "int_stripe": "stripe_id",
    "int_subscription": "subscription_id",
    "int_transactions": "transaction_id",
    "int_user": "user_id",
}

MODEL_CHECKS: tuple[Check, ...] = tuple(
    check_cls(table, key)
    for table, key in STAR_KEYS.items()
    for check_cls in (NotNull, Unique)
)
