"""Tests for data quality checks declared on non-warehouse tables."""

from tallyhouse.quality.checks import (
    AcceptedValues,
    NotNull,
    Relationship,
    Unique,
    count_failures,
)
from tallyhouse.quality.declared import MODEL_CHECKS, SOURCE_CHECKS
from tallyhouse.quality.screening import quarantine_bad_details
from tallyhouse.sources.warehouse import QUALITY
from tests.support import write_tables


def test_failure_counts_match_violation_rows(spark):
    orders = [
        (1, "a", 1),
        (1, "a", 2),
        (2, "A", 9),
        (None, None, 9),
        (None, "gone", None),
    ]
    tables = {
        "orders": spark.createDataFrame(orders, "id int, shop string, size bigint"),
        "shops": spark.createDataFrame(
            [("a", 1), ("a", 1), (None, None)], ["name", "id"]
        ),
    }
    expected = {
        NotNull("orders", "id"): 2,
        Unique("orders", "id"): 1,
        AcceptedValues("orders", "shop", ("a",)): 2,
        AcceptedValues("orders", "size", (1, 2)): 1,
        Relationship("orders", "shop", "shops", "name"): 2,
        Relationship("orders", "id", "shops", "id"): 1,
        Relationship("orders", "size", "orders", "id"): 2,
        NotNull("shops", "name"): 1,
    }
    actual = {
        row[:3]: row.failures
        for row in count_failures(tables, list(expected)).collect()
    }
    for check, failures in expected.items():
        assert actual[check.table, check.column, check.name] == failures
        assert check.violations(tables).count() == failures


def test_declared_checks_are_unique():
    assert (len(set(SOURCE_CHECKS)), len(set(MODEL_CHECKS))) == (29, 16)


def test_quarantine_rerun_overwrites_both_tables(spark, dirty_dir, tmp_path, warehouse):
    def get_row_counts():
        names = ("clean_purchases", "quarantined_purchases")
        return [warehouse.table(name, QUALITY).count() for name in names]

    result = quarantine_bad_details(spark, dirty_dir, warehouse)
    assert sum(get_row_counts()) == result.count() and get_row_counts()[1] > 0
    clean_dir = write_tables(tmp_path / "data", raw_subscription_details=[{"id": 1}])
    quarantine_bad_details(spark, clean_dir, warehouse)
    assert get_row_counts() == [1, 0]
