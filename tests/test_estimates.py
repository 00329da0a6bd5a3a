"""Tests comparing sketches and samples with exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from tallyhouse.definitions import get_sql_definition
from tallyhouse.plans.privacy import create_dev_subset
from tallyhouse.reports import sketches
from tallyhouse.schemas import SOURCE_TABLES
from tallyhouse.sources.raw import read_raw
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    run_sql,
    sample_dir,
)

CURRENT_SUBSCRIPTION_SQL = f"({get_sql_definition('current_subscription')})"


@pytest.fixture(params=["sample", "dirty", "empty"])
def folder(request, dirty_dir, empty_dir):
    return {"sample": sample_dir("sf0.1"), "dirty": dirty_dir, "empty": empty_dir}[
        request.param
    ]


def test_approx_paying_users_is_within_five_percent(spark, folder):
    _, exact = run_sql(
        folder,
        f"""WITH records AS (
            SELECT DISTINCT record_id, user_id, plan, written_at::DATE AS day
            FROM feed_subscription_details LEFT JOIN {CURRENT_SUBSCRIPTION_SQL} USING (user_id)
            WHERE user_id IS NOT NULL
        )
        SELECT plan, day, count(*), count(DISTINCT user_id),
               (SELECT count(DISTINCT user_id) FROM records
                WHERE plan IS NOT DISTINCT FROM this.plan AND this.day - day BETWEEN 0 AND 6)
        FROM records AS this GROUP BY plan, day""",
    )
    result = {
        row[:2]: row[2:]
        for row in sketches.approx_paying_users(spark, folder).collect()
    }
    assert result.keys() == {row[:2] for row in exact}
    for plan, day, purchase_count, *user_counts in exact:
        assert result[plan, day][0] == purchase_count
        assert list(result[plan, day][1:]) == pytest.approx(
            user_counts, rel=0.05, abs=2
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    _, exact = run_sql(
        folder,
        f"""SELECT plan, list_sort(list(revenue - discount_amount))
        FROM raw_subscription_details LEFT JOIN {CURRENT_SUBSCRIPTION_SQL} USING (user_id)
        WHERE revenue - discount_amount IS NOT NULL GROUP BY plan""",
    )
    result = sketches.approx_revenue_quantiles(spark, folder).collect()
    assert len(result) == len(exact) * len(sketches.PERCENTILES)
    for plan, percentile, n, estimate in result:
        values = dict(exact)[plan]
        assert n == len(values) and estimate in values
        assert bisect_left(values, estimate) <= (percentile / 100 + 0.001) * n + 1
        assert bisect_right(values, estimate) >= (percentile / 100 - 0.001) * n - 1


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    folder = sample_dir("sf0.1")
    result = sketches.approx_heavy_keys(spark, folder)
    assert_matches_definition(result, folder, "approx_heavy_keys")


def test_dev_subset_samples_ten_percent_of_users_with_all_their_rows(spark, tmp_path):
    folder = sample_dir("sf0.01")
    report = create_dev_subset(spark, folder, str(tmp_path)).collect()
    sampled_ids = {row.user_id for row in report}
    all_ids = set()
    copied_count = 0
    for table in SOURCE_TABLES:
        rows = read_raw(spark, folder, table).collect()
        expected = [row for row in rows if row.user_id in sampled_ids]
        assert_same_rows(read_raw(spark, str(tmp_path), table).collect(), expected)
        all_ids |= {row.user_id for row in rows} - {None}
        copied_count += len(expected)
    assert copied_count == sum(sum(row[1:]) for row in report)
    assert (
        abs(len(sampled_ids) - len(all_ids) / 10) <= 1.5 * math.sqrt(len(all_ids)) + 1
    )
    assert_same_rows(create_dev_subset(spark, folder).collect(), report)
