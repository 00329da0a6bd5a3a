"""Known-answer tests for the staging tables, star schema and marts. All user data is synthetic."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tallyhouse.inspection.tables import dates_newest_first
from tallyhouse.models import builds, staging, star
from tallyhouse.plans.publish import publish_marts
from tallyhouse.reports.customers import newest_users_first
from tallyhouse.reports.finance import transaction_wide_export
from tests.support import assert_same_rows, sample_dir, write_tables

PROFILE = {
    "user_id": "77café-É1",
    "password": "not-a-password",
    "first_name": "Ilse",
    "last_name": "Marrow",
    "username": "ilse",
    "email": "ilse@example.test",
    "avatar": "https//faces.example/1",
    "gender": "Other",
    "phone_number": "000-000-0000",
    "social_insurance_number": "000-00-0000",
    "date_of_birth": "1991-05-06",
    "role": "archivist",
    "city": "Northmere",
    "street_name": "Kiln Row",
    "street_address": "4 Kiln Row",
    "zip_code": "02759",
    "state": "Eastshire",
    "country": "Nowhere",
    "lat": "23.343422",
    "lng": "-134.33439",
    "dt_current_timestamp": "1710598506",
}


def profiles(spark, *overrides):
    schema = ", ".join(f"{name} string" for name in PROFILE)
    return spark.createDataFrame([PROFILE | override for override in overrides], schema)


def test_stage_user_casts_string_columns(spark):
    expected = {name: PROFILE[name] for name in list(PROFILE)[:18]} | {
        "zip_code": 2759,
        "lat": 23.343422,
        "long": -134.33439,
        "dt_timestamp": datetime(2024, 3, 16, 14, 15, 6),
    }
    assert staging.stage_user(profiles(spark, {})).first().asDict() == expected


@pytest.mark.parametrize(
    ("winner", "loser"),
    [
        ({"dt_current_timestamp": "1000"}, {"dt_current_timestamp": "999"}),
        ({"dt_current_timestamp": None}, {}),
        ({"password": None, "role": "z"}, {"role": "a"}),
        ({"zip_code": "9"}, {"zip_code": "10"}),
    ],
)
def test_stage_user_deduplication_precedence(spark, winner, loser):
    expected = staging.stage_user(profiles(spark, winner)).collect()
    assert (
        staging.stage_user(profiles(spark, loser, winner, loser)).collect() == expected
    )


def test_date_dimension_derives_date_parts_and_surrogate_keys(spark):
    parts = {
        datetime(2024, 3, 16, 14, 15, 6): (14, 16, 6, 11, 3, 1, 2024),
        datetime(2024, 5, 17, 16, 15, 6): (16, 17, 5, 20, 5, 2, 2024),
        datetime(2024, 12, 30): (0, 30, 1, 1, 12, 4, 2024),
        datetime(2021, 1, 3): (0, 3, 7, 53, 1, 1, 2021),
    }
    users = spark.createDataFrame(
        [(ts,) for ts in parts] * 2, "dt_timestamp timestamp_ntz"
    )
    dates = star.date_dimension(users).collect()
    assert_same_rows(
        [row[1:] for row in dates], [(*part, ts) for ts, part in parts.items()]
    )
    keys = {row.month: row.date_id for row in dates}
    assert keys[3] == "eeb68967d77524deec852af544336bc1"
    assert keys[5] == "ba172c3b06d2b557f60d6514314127d6"


def test_fact_table_keeps_orphans_and_fans_out_on_bank_accounts(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        raw_subscription_details=[
            {
                "id": 1,
                "user_id": "a",
                "revenue": 10.0,
                "discount_amount": 100.0,
                "quantity": 3,
            },
            {"id": 2, "user_id": "unknown"},
        ],
        raw_subscription=[{"id": 7, "user_id": "a", "plan": "Gold"}],
        raw_bank=[{"user_id": "a"}] * 2,
    )
    facts = builds.int_transactions(spark, folder)
    expected = [(1, 7, -90.0), (1, 7, -90.0), (2, None, None)]
    assert_same_rows(
        facts["transaction_id", "subscription_id", "net_revenue"].collect(), expected
    )


def test_duplicate_subscription_id_attributes_revenue_to_both_plans(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        raw_subscription_details=[
            {"user_id": "a", "revenue": 100.0, "discount_amount": 10.0},
            {"user_id": "a", "revenue": 100.0},
            {"user_id": "b", "revenue": 60.0, "discount_amount": 20.0},
        ],
        raw_subscription=[
            {"id": 7, "user_id": "a", "plan": "Gold"},
            {"id": 7, "user_id": "b", "plan": "Basic"},
        ],
    )
    revenue = builds.top_subscription_plan(spark, folder)
    discounts = builds.avg_discount_amount_by_plan(spark, folder)
    assert dict(revenue.collect()) == {"Gold": 130, "Basic": 130}
    assert dict(discounts.collect()) == {"Gold": 15, "Basic": 15}


def test_marts_aggregate_without_materializing_join_fanout(spark, tmp_path):
    row = {
        "id": 1,
        "user_id": "a",
        "plan": "Gold",
        "revenue": 3.0,
        "discount_amount": 1.0,
    }
    names = ("bank", "credit_card", "stripe", "subscription", "subscription_details")
    folder = write_tables(tmp_path, **{f"raw_{name}": [row] * 10_000 for name in names})
    assert builds.top_subscription_plan(spark, folder).first()[1] == pytest.approx(
        2 * 10_000.0**6
    )


@pytest.mark.parametrize("query", [builds.int_transactions, transaction_wide_export])
def test_users_without_purchases_cause_no_join_fanout(spark, tmp_path, query):
    rows = [{"id": 1, "user_id": "idle"}] * 5_000 + [{"id": 2, "user_id": "buyer"}]
    tables = {
        f"raw_{name}": rows
        for name in ("bank", "credit_card", "stripe", "subscription")
    }
    folder = write_tables(tmp_path, raw_subscription_details=rows[-1:], **tables)
    assert query(spark, folder).count() == 1


def test_staging_casts_numeric_strings(spark, tmp_path):
    purchase = {
        "id": "1",
        "revenue": "12.34",
        "quantity": "2.5",
        "rating": "good",
        "extra": "x",
    }
    pq.write_table(
        pa.Table.from_pylist([purchase]), tmp_path / "raw_subscription_details.parquet"
    )
    staged = builds.stg_subscription_details(spark, str(tmp_path))
    assert staged.collect() == [(1, None, 12.34, 3, None, None)]


@pytest.mark.parametrize("build", [builds.stg_bank, builds.stg_stripe, builds.stg_user])
def test_strict_staging_fails_on_non_numeric_strings(spark, dirty_dir, build):
    with pytest.raises(PySparkException, match="no number"):
        build(spark, dirty_dir, strict=True)


@pytest.mark.parametrize("query", [newest_users_first, dates_newest_first])
def test_rows_are_sorted_by_timestamp_descending(spark, query):
    rows = query(spark, sample_dir("sf0.01")).collect()
    timestamps = [row.dt_timestamp or datetime.max for row in rows]
    assert timestamps == sorted(timestamps, reverse=True)


def test_published_views_and_tables_match_exactly(spark):
    published = publish_marts(spark, sample_dir("sf0.01")).collect()
    dev, prod = [
        {row[3:] for row in published if row.env == env} for env in ("dev", "prod")
    ]
    assert dev == prod
