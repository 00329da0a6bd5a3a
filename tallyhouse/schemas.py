"""Schemas for the source tables, their feeds and the landed batch lines."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = LongType()
FLOAT = DoubleType()
TIME = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# Listed in the order in which the application appends a batch.
RAW_SCHEMAS = {
    "bank": build_schema(
        id=INTEGER,
        account_number=TEXT,
        iban=TEXT,
        bank_name=TEXT,
        routing_number=TEXT,
        swift_bic=TEXT,
        user_id=TEXT,
        dt_current_timestamp=TEXT,
    ),
    "credit_card": build_schema(
        id=INTEGER,
        credit_card_number=TEXT,
        credit_card_expiry_date=TEXT,
        credit_card_type=TEXT,
        user_id=TEXT,
        dt_current_timestamp=TEXT,
    ),
    "stripe": build_schema(
        id=INTEGER,
        valid_card=TEXT,
        token=TEXT,
        month=TEXT,
        year=TEXT,
        ccv=TEXT,
        ccv_amex=TEXT,
        user_id=TEXT,
        dt_current_timestamp=TEXT,
    ),
    "subscription": build_schema(
        id=INTEGER,
        plan=TEXT,
        status=TEXT,
        payment_method=TEXT,
        subscription_term=TEXT,
        payment_term=TEXT,
        user_id=TEXT,
        dt_current_timestamp=TEXT,
    ),
    "subscription_details": build_schema(
        id=INTEGER,
        user_id=TEXT,
        revenue=FLOAT,
        quantity=INTEGER,
        discount_amount=FLOAT,
        rating=INTEGER,
    ),
    "user": build_schema(
        id=INTEGER,
        user_id=TEXT,
        password=TEXT,
        first_name=TEXT,
        last_name=TEXT,
        username=TEXT,
        email=TEXT,
        avatar=TEXT,
        gender=TEXT,
        phone_number=TEXT,
        social_insurance_number=TEXT,
        date_of_birth=TEXT,
        role=TEXT,
        city=TEXT,
        street_name=TEXT,
        street_address=TEXT,
        zip_code=TEXT,
        state=TEXT,
        country=TEXT,
        lat=FLOAT,
        lng=FLOAT,
        credit_card_id=INTEGER,
        subscription_id=INTEGER,
        dt_current_timestamp=INTEGER,
    ),
}

SOURCE_TABLES = tuple(RAW_SCHEMAS)

LOAD_TIMESTAMP_COLUMN = "dt_current_timestamp"
TIMESTAMPED_TABLES = tuple(
    name
    for name, schema in RAW_SCHEMAS.items()
    if LOAD_TIMESTAMP_COLUMN in schema.names
)

_SYNC_COLUMNS = build_schema(record_id=INTEGER, written_at=TIME, synced_at=TIME)

FEED_SCHEMAS = {
    name: StructType(_SYNC_COLUMNS.fields + RAW_SCHEMAS[name].fields)
    for name in ("subscription", "subscription_details", "user")
}

FEEDS = tuple(FEED_SCHEMAS)

LANDING_SCHEMA = build_schema(
    line_id=INTEGER, batch_at=TIME, table_name=TEXT, line_text=TEXT
)

# The exact string values that the application may write to each enum column.
ACCEPTED_VALUES = {
    "gender": ("Male", "Female", "Other"),
    "plan": ("Standard", "Basic", "Platinum", "Gold", "Bronze"),
    "status": ("Active", "Idle", "Blocked", "Cancelled"),
    "payment_method": (
        "Google Pay",
        "Credit Card",
        "Paypal",
        "Bitcoins",
        "Money Transfer",
        "Alipay",
    ),
    "subscription_term": ("Weekly", "Monthly", "Yearly", "Lifetime", "Quinquennal"),
    "payment_term": (
        "Full Subscription",
        "Monthly Payment",
        "Payment in Advance",
        "Pay per Use",
    ),
    "credit_card_type": ("visa", "mastercard", "discover", "diners_club", "laser"),
    "token": ("tok_visa", "tok_mastercard", "tok_discover"),
}

SUBSCRIPTION_ATTRIBUTES = (
    "plan",
    "status",
    "payment_method",
    "subscription_term",
    "payment_term",
)

# The inclusive (min, max) range that the application writes for each purchase measure.
PURCHASE_RANGES = {
    "revenue": (10, 1000),
    "quantity": (1, 10),
    "discount_amount": (0, 100),
    "rating": (1, 5),
}

# The grain of each warehouse table, stored as its table comment in the catalog.
TABLE_DESCRIPTIONS = {
    "stg_bank": "A source row of a user's bank account, with integer account and routing numbers.",
    "stg_credit_card": "A source row of a user's card.",
    "stg_stripe": "A source row of a card's registration with the payment provider.",
    "stg_subscription": "A subscription as a user took it out or changed it.",
    "stg_subscription_details": "A purchase, with its amounts, quantity and rating.",
    "stg_user": "A user's latest profile, with the time when it was loaded.",
    "int_bank": "A staged bank account without its owner.",
    "int_credit_card": "A staged card without its owner.",
    "int_stripe": "A staged payment-provider registration without its owner.",
    "int_subscription": "A staged subscription without its owner.",
    "int_user": "A user, with the personal details of their latest profile in clear.",
    "int_address": "The latest address of one user; the members of a household repeat it.",
    "int_date": "A second in which a latest profile was loaded, with its calendar parts.",
    "int_transactions": (
        "A purchase with one combination of its user's subscription, card, provider and bank rows."
    ),
    "top_subscription_plan": "A plan, with the net revenue of its facts.",
    "avg_discount_amount_by_plan": "A plan, with the mean discount of its facts.",
}
