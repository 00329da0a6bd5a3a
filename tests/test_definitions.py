"""Tests comparing each query with its SQL definition on sample, dirty and empty tables."""

import pytest

from tallyhouse.catalog import catalog
from tallyhouse.definitions import has_sql_definition
from tests.dirty_data import generate_dirty_tables
from tests.support import assert_matches_definition, write_tables

QUERIES = catalog()
QUERIES_WITH_DEFINITIONS = [name for name in QUERIES if has_sql_definition(name)]

SKEW_AWARE_QUERIES = [
    "account_risk_scores",
    "check_relationships",
    "duplicate_user_candidates",
    "finance_cube",
    "hops_from_blocked_users",
    "incremental_fact_refresh",
    "int_transactions",
    "plan_revenue_backfill",
    "quarantine_bad_details",
    "top_subscription_plan",
    "plan_at_purchase",
    "replication_lag_report",
    "revenue_by_bank",
    "revenue_concentration",
    "revenue_outliers",
    "newest_users_first",
    "stream_subscription_first_purchase",
    "subscription_transitions",
    "transaction_wide_export",
    "user_address_history",
]

UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


@pytest.fixture
def plans(spark, monkeypatch):
    """Capture the plan of every written DataFrame, since a materialized result is just a scan."""
    df_class = type(spark.range(0))
    captured_plans = []
    original_write = df_class.write.fget

    def capture_write(df):
        captured_plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write(df)

    monkeypatch.setattr(df_class, "write", property(capture_write))
    return captured_plans


def test_captures_plans_of_saved_tables(spark, warehouse, plans):
    warehouse.save(
        spark.range(2).crossJoin(spark.range(2).toDF("other")), "pairs", None
    )
    assert any(operator in plans[0] for operator in UNSCALABLE_OPERATORS)


def test_finance_cube_counts_users_with_hot_subscription_ids_once(
    spark, tmp_path, small_hot_keys
):
    tables = generate_dirty_tables(seed=4)
    for i, row in enumerate(tables["raw_subscription"][:60]):
        row["id"] = i % 3
    folder = write_tables(tmp_path, **tables)
    assert_matches_definition(
        QUERIES["finance_cube"](spark, folder), folder, "finance_cube"
    )
