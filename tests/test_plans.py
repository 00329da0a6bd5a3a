"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from tallyhouse.catalog import catalog
from tallyhouse.models import marts, star
from tallyhouse.operators.skew import HOT_KEY_SETTING
from tallyhouse.session import materialize
from tallyhouse.sources.raw import read_raw_tables
from tests.support import get_executed_plan, sample_dir, settings

QUERIES = catalog()


@pytest.fixture
def folder(spark):
    """Yield the sample data directory with auto-broadcast disabled to simulate large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield sample_dir("sf0.01")


def count_shuffles(plan):
    return len(re.findall(r"- Exchange hashpartitioning", plan))


def test_revenue_mart_prunes_unused_columns(spark, folder):
    plan = get_executed_plan(
        marts.revenue_mart(marts.plan_totals(read_raw_tables(spark, folder)))
    )
    read_schemas = ",".join(re.findall(r"ReadSchema: struct<(.*?)>", plan))
    required_columns = {"user_id", "id", "plan", "revenue", "discount_amount"}
    assert set(re.findall(r"(\w+):", read_schemas)) == required_columns


@pytest.mark.parametrize(("hot_key_rows", "salted"), [(10**6, False), (500, True)])
def test_fact_table_shuffles_each_input_once(spark, folder, hot_key_rows, salted):
    inputs = [
        materialize(df) for df in star.stage_fact_inputs(read_raw_tables(spark, folder))
    ]
    with settings(spark, {HOT_KEY_SETTING: hot_key_rows}):
        plan = get_executed_plan(star.transaction_facts(*inputs))
    assert count_shuffles(plan) == len(inputs)
    assert ("_salt" in plan) == salted


@pytest.mark.parametrize(
    ("name", "scans", "expected_shuffles"),
    [
        ("source_quality_report", 6, 1),
        ("raw_column_profile", 6, 2),
        ("partial_load_audit", 6, 2),
        ("link_first_card_and_subscription", 2, 1),
    ],
)
def test_multi_table_reports_avoid_joins(spark, folder, name, scans, expected_shuffles):
    plan = get_executed_plan(QUERIES[name](spark, folder))
    assert (plan.count("FileScan"), count_shuffles(plan)) == (scans, expected_shuffles)
    assert "Join" not in plan


@pytest.mark.parametrize("name", ["revenue_concentration", "newest_users_first"])
def test_global_ranking_avoids_single_partition(spark, folder, name):
    assert "SinglePartition" not in get_executed_plan(QUERIES[name](spark, folder))


def test_top_users_per_plan_uses_partial_window_group_limit(spark, folder):
    plan = get_executed_plan(QUERIES["top_users_per_plan"](spark, folder))
    assert re.search(r"WindowGroupLimit .* Partial", plan)
