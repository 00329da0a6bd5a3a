"""Generate small random tables with far more data quality issues than real data.

All values are synthetic, including the passwords, card numbers and malformed JSON. Values are
sampled from short lists, so ties, collisions, nulls and duplicates are common. One user ID is a
hot key.
"""

import json
import random
from datetime import UTC, datetime, timedelta

from tallyhouse.schemas import (
    ACCEPTED_VALUES,
    FEEDS,
    RAW_SCHEMAS,
    LOAD_TIMESTAMP_COLUMN,
)

_USERS = [f"u{i}" for i in range(40)] + ["U1", "u1 ", "", "ü", "￿", "😀", None]
_NUMBERS = [
    "007",
    " 12 ",
    "12.5",
    "-12.5",
    "+3",
    "12.",
    ".5",
    "1e3",
    "\t1",
    "1\n",
    "٣",
    "",
    "N/A",
]
_NUMBERS += ["9223372036854775807", "9223372036854775808", "0.49"]
_NAMES = ["Ann", " ann", "Anne", "Añn", "An", "ANNA", "😀nn", "Bo", ""]
_INVALID_TIMESTAMPS = [
    "",
    "0000-00-00 00:00:00",
    "2024-02-30 00:00:00",
    "2024-03-01",
    "01/03/2024 22:00",
]
_INVALID_TIMESTAMPS += [
    " 2024-03-01 00:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01T00:00:00",
]
_INVALID_TIMESTAMPS += [
    "0000-01-01 00:00:00",
    "2024-03-01 00:00:00\n",
    "2024-03-01 00:00:00.5",
]
_CARDS = [f"1000-{i}" for i in range(45)] + [""] * 3

_CHOICES = {
    **{
        name: [*values, *values, values[0].lower(), ""]
        for name, values in ACCEPTED_VALUES.items()
    },
    **dict.fromkeys(["account_number", "routing_number", "ccv", "ccv_amex"], _NUMBERS),
    **dict.fromkeys(
        ["id", "credit_card_id", "subscription_id"], [*range(-2, 90), 2**63 - 1]
    ),
    **dict.fromkeys(["credit_card_number", "valid_card", "iban"], _CARDS),
    **dict.fromkeys(
        ["lat", "lng"], [0.0, -0.0000004, 0.0000005, 0.0005, -71.25, 1e7, 23.343422]
    ),
    "status": ["Active"] * 9 + ["Cancelled"] * 4 + ["Idle", "Blocked", "active"],
    "payment_method": ["Credit Card"] * 4 + ["Paypal", "credit card"],
    "user_id": _USERS,
    "first_name": _NAMES,
    "last_name": ["Lee", "lee ", "Le", "Lée"],
    "email": ["a@Example.test ", "a@b@c.test", "nobody", "a@", ""],
    "social_insurance_number": [f"1000-{i}" for i in range(400)] + [""] * 20,
    "date_of_birth": ["1990-01-31"] * 5 + ["1990-02-30", "1990-1-31", "unknown"],
    "zip_code": ["01234", "1234", " 1234", "1234.0", "1234-5", ""],
    "credit_card_expiry_date": [
        "2025-03-01",
        "2025-04-01",
        "2025-07-01",
        "2025",
        "03/25",
        "",
        "-",
    ],
    "year": ["2025", "2025", "25", ""],
    "month": ["03", "3", "04", "13", "003", ""],
    "revenue": [
        10.0,
        10.01,
        10.1,
        10.2,
        11.3,
        99.99,
        1000.0,
        1000.01,
        -5.0,
        0.125,
        1.005,
        1e7,
    ],
    "discount_amount": [0.0, 0.0, 0.01, 10.0, 10.01, 30.0, 100.0, 100.01, -5.0],
    "quantity": [1, 1, 1, 10, 11, 0],
    "rating": [0, 1, 3, 5, 6],
}
# DST edge cases: New York skips 02:30 on the first date and repeats 01:30 on the last.
_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 31, 23, 59, 59),
    datetime(2024, 4, 1),
    datetime(2024, 4, 1, 2),
    datetime(2024, 6, 15, 12),
    datetime(2024, 9, 30, 23, 59, 59),
    datetime(2024, 10, 1),
    datetime(2024, 11, 3, 1, 30),
]
_MALFORMED_LINES = [
    None,
    "",
    "[]",
    "null",
    "7",
    '{"id":1',
    '{"id":1} x',
    '{"id":1}{"id":2}',
]
_MALFORMED_LINES += ["{'id':1}", '[{"id":1}]', '{"id":01}', '{"id":1}]']
_EDGE_CASE_VALUES = [
    "12",
    "012",
    " 12",
    "1.5",
    1.5,
    2**63,
    True,
    [1],
    {"a": "b"},
    None,
    'say "hi"',
    "",
]


def generate_dirty_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    row_counts = {"subscription_details": 400, "subscription": 110, "user": 110}
    tables = {}
    for table in RAW_SCHEMAS:
        rows = [_row(rng, table) for _ in range(row_counts.get(table, 35))]
        tables[f"raw_{table}"] = rows + rng.sample(rows, 4)
    for card_row, stripe_row in zip(
        tables["raw_credit_card"][:20], tables["raw_stripe"]
    ):
        stripe_row.update(
            user_id=card_row["user_id"], valid_card=card_row["credit_card_number"]
        )
    for table in FEEDS:
        records = [
            _make_feed_record(rng, table, record_id)
            for record_id in range(row_counts[table] // 2)
        ]
        tables[f"feed_{table}"] = records + rng.choices(records, k=15)
    tables["landing_lines"] = [
        _make_landing_line(rng, line_id) for line_id in range(200)
    ]
    return tables


def _row(rng: random.Random, table: str) -> dict:
    default_choices = ["a", "B", "é"]
    row = {
        name: rng.choice(_CHOICES.get(name, default_choices))
        for name in RAW_SCHEMAS[table].names
    }
    if rng.random() < (0.3 if table in ("subscription_details", "user") else 0.08):
        row["user_id"] = "u0"
    timestamp = rng.choice(_TIMESTAMPS)
    if table == "user":
        epoch_seconds = int(timestamp.replace(tzinfo=UTC).timestamp())
        row[LOAD_TIMESTAMP_COLUMN] = (
            epoch_seconds
            if rng.random() < 0.95
            else rng.choice([-1, 2**62, 253402300800])
        )
    elif LOAD_TIMESTAMP_COLUMN in row:
        row[LOAD_TIMESTAMP_COLUMN] = (
            str(timestamp) if rng.random() < 0.85 else rng.choice(_INVALID_TIMESTAMPS)
        )
    return {name: None if rng.random() < 0.06 else value for name, value in row.items()}


def _make_feed_record(rng: random.Random, table: str, record_id: int) -> dict:
    offset = timedelta(
        hours=1.5 * rng.randrange(64), microseconds=rng.choice([0, 0, 1, -1])
    )
    written_at = datetime(2025, 3, 8) + offset
    synced_at = datetime(2025, 3, written_at.day + rng.choice([0, 0, 1, 5]), 19)
    sync_metadata = {
        "record_id": record_id,
        "written_at": written_at,
        "synced_at": synced_at,
    }
    return sync_metadata | _row(rng, table)


def _make_landing_line(rng: random.Random, line_id: int) -> dict:
    table = rng.choice(list(RAW_SCHEMAS))
    record = _row(rng, table)
    if rng.random() < 0.6:
        record[rng.choice([*record, "id", "Id", 'a"b', "x.y", ""])] = rng.choice(
            _EDGE_CASE_VALUES
        )
    json_line = json.dumps(
        record, separators=(",", ":"), ensure_ascii=rng.random() < 0.5
    )
    return {
        "line_id": line_id,
        "batch_at": rng.choice(_TIMESTAMPS),
        "table_name": table if rng.random() < 0.9 else table.title(),
        "line_text": json_line if rng.random() < 0.8 else rng.choice(_MALFORMED_LINES),
    }
