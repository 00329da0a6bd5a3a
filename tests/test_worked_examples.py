"""Tests for reports and audits against hand-calculated results for a few synthetic customers.

Ann subscribes to Gold in January and cancels in March, with two bank accounts and net revenue of
120. Bo subscribes to Basic in February with net revenue of 50, reusing Ann's first subscription ID.
Cy subscribes to Gold on January 31 and makes no purchases. One purchase of 7 has a null user ID.

Join fan-out turns Ann's purchases into 8 fact rows, which produce 8 join matches with Gold and 4
with Basic. Bo's single fact row matches each plan once.
"""

from datetime import UTC, date, datetime

import pytest

from tallyhouse.catalog import catalog
from tests.support import assert_same_rows, write_tables

QUERIES = catalog()
JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
ANN_JOINS = datetime(2024, 1, 30)
CY_JOINS = datetime(2024, 1, 31)
BO_JOINS = datetime(2024, 2, 1)
ANN_LEAVES = datetime(2024, 3, 1)


def subscription(subscription_id, user_id, plan, status, event_time=None):
    ts = event_time and str(event_time)
    return dict(
        id=subscription_id,
        user_id=user_id,
        plan=plan,
        status=status,
        dt_current_timestamp=ts,
    )


def make_profile(user_id, city, event_time):
    ts = int(event_time.replace(tzinfo=UTC).timestamp())
    return dict(
        user_id=user_id, country="X", state="Y", city=city, dt_current_timestamp=ts
    )


def purchase(user_id, revenue, discount=0.0):
    return dict(user_id=user_id, revenue=revenue, discount_amount=discount)


def make_sync_metadata(record_id, day, hour=1, month=4, days_late=0):
    synced_at = datetime(2025, month, day + days_late, 19)
    return dict(
        record_id=record_id,
        written_at=datetime(2025, month, day, hour),
        synced_at=synced_at,
    )


@pytest.fixture(scope="module")
def customers(tmp_path_factory):
    card = dict(id=5, user_id="ann", credit_card_number="1", credit_card_type="visa")
    return write_tables(
        tmp_path_factory.mktemp("customers"),
        raw_subscription=[
            subscription(1, "ann", "Gold", "Active", ANN_JOINS),
            subscription(2, "ann", "Gold", "Cancelled", ANN_LEAVES),
            subscription(1, "bo", "Basic", "Active", BO_JOINS),
            subscription(3, "cy", "Gold", "Active", CY_JOINS),
        ],
        raw_user=[
            make_profile("ann", "Old", ANN_JOINS),
            make_profile("ann", "New", ANN_LEAVES),
            make_profile("bo", "Old", BO_JOINS),
        ],
        raw_bank=[dict(user_id="ann", bank_name=name) for name in ("North", "South")],
        raw_credit_card=[card | dict(credit_card_expiry_date="2026-03-01")],
        raw_stripe=[
            dict(id=8, user_id="ann", valid_card="1", year="2026", month="3"),
            dict(id=9, user_id="bo", valid_card="1"),
        ],
        raw_subscription_details=[
            purchase("ann", 100.0, 10.0),
            purchase("ann", 30.0),
            purchase("bo", 55.0, 5.0),
            purchase(None, 7.0),
        ],
        feed_subscription=[
            make_sync_metadata(1, 2) | subscription(4, "dee", "Silver", "Active"),
            make_sync_metadata(2, 2) | subscription(4, "bo", "Basic", "Active"),
            make_sync_metadata(3, 2) | subscription(3, None, "Gold", "Active"),
        ],
        feed_subscription_details=[
            *[make_sync_metadata(1, 1) | purchase("bo", 20.0)] * 2,
            make_sync_metadata(2, 1, hour=3, days_late=1) | purchase("bo", 25.0, 5.0),
        ],
    )


# Maps each query name to a filter condition and the expected rows.
EXAMPLES = {
    "cohort_retention": (
        "true",
        [
            *[
                (JAN, JAN, 0, 2, 2, 1.0),
                (JAN, FEB, 1, 2, 2, 1.0),
                (JAN, MAR, 2, 2, 1, 0.5),
            ],
            *[(FEB, FEB, 0, 1, 1, 1.0), (FEB, MAR, 1, 1, 1, 1.0)],
        ],
    ),
    "daily_active_subscribers": (
        "net_change != 0 OR day = '2024-02-29'",
        [
            *[(date(2024, 1, 30), "Gold", 1, 1), (date(2024, 1, 31), "Gold", 2, 1)],
            *[(date(2024, 2, 29), "Gold", 2, 0), (MAR, "Gold", 1, -1)],
            *[(FEB, "Basic", 1, 1), (date(2024, 2, 29), "Basic", 1, 0)],
        ],
    ),
    # Cy is right-censored at 30 days, so is not at risk when Ann cancels at 31 days.
    "subscription_survival": ("true", [("Gold", 31, 1, 1, 0.0)]),
    "subscription_transitions": (
        "true",
        [("Gold", "Active", "Gold", "Cancelled", 1, 1, 31.0)],
    ),
    "subscription_periods": (
        "user_id = 'ann'",
        [
            ("ann", 1, "Gold", "Active", ANN_JOINS, ANN_LEAVES, False),
            ("ann", 2, "Gold", "Cancelled", ANN_LEAVES, None, True),
        ],
    ),
    "user_address_history": (
        "user_id = 'ann'",
        [
            ("ann", 1, None, "Old", None, "Y", "X", ANN_JOINS, ANN_LEAVES, False),
            ("ann", 2, None, "New", None, "Y", "X", ANN_LEAVES, None, True),
        ],
    ),
    # By day two, Bo's total spend is 90 and his new subscription ID joins to both Basic and Silver.
    "plan_revenue_backfill": (
        "true",
        [
            *[(date(2025, 4, 1), *row) for row in [("Gold", 550.0), ("Basic", 310.0)]],
            *[(date(2025, 4, 2), *row) for row in [("Gold", 570.0), ("Basic", 420.0)]],
            (date(2025, 4, 2), "Silver", 90.0),
        ],
    ),
    "monthly_plan_revenue": (
        "plan = 'Gold'",
        [
            ("Gold", 2024, 2, 1, 50.0, 50.0, None),
            ("Gold", 2024, 3, 8, 480.0, 530.0, 50.0),
        ],
    ),
    "finance_cube": (
        "rolled_up IN (5, 7)",
        [
            (5, None, "Active", None, 10, 2, 580.0, 5.0, None),
            (5, None, "Cancelled", None, 4, 1, 240.0, 5.0, None),
            (7, None, None, None, 14, 2, 820.0, 5.0, None),
        ],
    ),
    "revenue_by_bank": (
        "true",
        [("North", "visa", 1, 60.0), ("South", "visa", 1, 60.0), (None, None, 2, 57.0)],
    ),
    "revenue_by_geography": (
        "depth = 0 OR country = 'X'",
        [
            *[(0, None, None, None, 4, 2, 177.0), (1, "X", None, None, 3, 2, 170.0)],
            *[(2, "X", "Y", None, 3, 2, 170.0), (3, "X", "Y", "New", 2, 1, 120.0)],
            (3, "X", "Y", "Old", 1, 1, 50.0),
        ],
    ),
    "stream_quality_monitor": (
        "failures > 0",
        [
            (date(2025, 4, 2), "id", "unique", 3, 2),
            (date(2025, 4, 2), "user_id", "relationships", 3, 1),
            (date(2025, 4, 2), "plan", "accepted_values", 3, 1),
        ],
    ),
    "source_freshness": (
        "table_name IN ('raw_user', 'raw_bank')",
        [("raw_user", ANN_LEAVES, 0), ("raw_bank", None, None)],
    ),
    "repeated_charges": ("true", [(2, "bo", datetime(2025, 4, 1, 3), 20.0, 1, 7200.0)]),
    "mart_inflation_audit": (
        "true",
        [("Gold", 9, 530.0, 2, 120.0, 530 / 120), ("Basic", 5, 290.0, 1, 50.0, 5.8)],
    ),
    "fact_fanout_audit": ("true", [("ann", 2, 2, 1, 1, 2, 4, 6, 360.0)]),
    "partial_load_audit": (
        "true",
        [
            (BO_JOINS, "raw_bank,raw_credit_card", 1),
            (
                CY_JOINS,
                "raw_bank,raw_credit_card,raw_stripe,raw_subscription_details,raw_user",
                1,
            ),
        ],
    ),
    "missed_load_gaps": (
        "table_name = 'raw_user'",
        [
            ("raw_user", datetime(2024, 1, 30, 2), BO_JOINS, 2 * 12 - 1),
            ("raw_user", datetime(2024, 2, 1, 2), ANN_LEAVES, 29 * 12 - 1),
        ],
    ),
    # The two purchases have replication lags of 18 and 40 hours.
    "replication_lag_report": (
        "table_name = 'feed_subscription_details'",
        [
            (
                "feed_subscription_details",
                date(2025, 4, 1),
                3,
                2,
                1,
                104400.0,
                144000.0,
                144000.0,
            )
        ],
    ),
    "card_expiry_reconciliation": (
        "true",
        [
            (8, 5, "ann", "2026", "03", "2026-03-01", "match"),
            (9, None, "bo", None, None, None, "no_card"),
        ],
    ),
}


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(spark, customers, name):
    condition, expected = EXAMPLES[name]
    assert_same_rows(
        QUERIES[name](spark, customers).filter(condition).collect(), expected
    )


def test_revenue_bridge_reconciles_with_weekly_totals(spark, tmp_path):
    spend_by_day = {
        1: {"ann": 10.0, "bo": 20.0, None: 5.0},
        7: {"ann": 15.0, "regular": 30.0, "newcomer": 40.0},
        14: {"ann": 12.0, "bo": 1.0, None: 2.0},
    }
    rows = [
        (day, purchase(*item))
        for day, spend in spend_by_day.items()
        for item in spend.items()
    ]
    data_dir = write_tables(
        tmp_path,
        raw_subscription_details=[purchase("regular", 99.0)],
        feed_subscription_details=[
            make_sync_metadata(n, day) | row for n, (day, row) in enumerate(rows)
        ],
    )
    bridge = QUERIES["weekly_revenue_bridge"](spark, data_dir).collect()
    assert {(row.week.day, *row[1:]) for row in bridge} == {
        (31, "opening", 2, 35.0, False),
        *[
            (7, "expanded", 1, 5.0, True),
            (7, "returned", 1, 30.0, True),
            (7, "new", 1, 40.0, True),
        ],
        *[(7, "lapsed", 1, -20.0, True), (7, "unattributed", 0, -5.0, True)],
        *[(14, "contracted", 1, -3.0, False), (14, "returned", 1, 1.0, False)],
        *[(14, "pending", 2, -70.0, False), (14, "unattributed", 0, 2.0, False)],
    }
    for day, spend in spend_by_day.items():
        assert sum(r.change for r in bridge if r.week <= date(2025, 4, day)) == sum(
            spend.values()
        )


def test_revenue_is_recognized_in_whole_cents_and_without_gaps(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        raw_subscription=[
            subscription(1, "ann", "Gold", "Idle") | {"subscription_term": "Weekly"}
        ],
        feed_subscription_details=[
            *[
                make_sync_metadata(record_id, 29) | purchase("ann", 10.0)
                for record_id in (1, 1, 2)
            ],
            make_sync_metadata(3, 30) | purchase("ann", 0.0, 1.0),
            make_sync_metadata(4, 1, month=7) | purchase("ann", 7.0),
            make_sync_metadata(5, 30) | purchase("nobody", 3.0),
        ],
    )
    schedule = QUERIES["revenue_recognition"](spark, data_dir).collect()
    # Revenue recognized in April is 2/7 of 10.00 twice (2.85 each) plus 1/7 of -1.00 (-0.14).
    assert {(row.plan, row.month.month, *row[2:]) for row in schedule} == {
        ("Gold", 4, 19.0, 5.56, 13.44),
        ("Gold", 5, 0.0, 13.44, 0.0),
        ("Gold", 6, 0.0, 0.0, 0.0),
        ("Gold", 7, 7.0, 7.0, 0.0),
        (None, 4, 3.0, 3.0, 0.0),
    }
