"""The daily production pipeline, from newly synced rows to quality-checked finance marts."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.joins import skew_join
from tallyhouse.plans.refresh import build_tables, check_results_table, warehouse_tables
from tallyhouse.plans.run_log import BUILT, RunLog
from tallyhouse.schemas import FEEDS
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.raw import read_tables_for_staging, append_feed_records
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming.ingest import ingest_feed, read_ingested_records

MAX_RETRIES = 2


def get_run_log(warehouse: Warehouse, run_date: date) -> RunLog:
    """Return the run log for ``run_date``."""
    return RunLog(
        warehouse.spark, f"{warehouse.root}/{warehouse.env}/runs/{run_date.isoformat()}"
    )


def daily_warehouse_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Ingest the feeds, rebuild and check the warehouse, and return both marts joined on plan.

    A failed table build is retried twice, after which its downstream tables are skipped and the run
    fails. A run is identified by its date, today by default. Rerunning with the same date resumes
    it: completed steps, including ingestion, are skipped, so all tables in a run are built from the
    same rows. Failed quality checks are recorded in the quality layer and do not modify any table.
    """
    warehouse = warehouse or Warehouse.scratch(spark, "prod")
    run_log = get_run_log(warehouse, run_date or datetime.now(UTC).date())
    raw_folder = f"{warehouse.root}/{warehouse.env}/raw"

    def ingest(feed: str) -> DataFrame:
        if not run_log.is_built(f"feed_{feed}"):
            ingest_feed(spark, data_dir, feed, raw_folder)
            run_log.record(f"feed_{feed}", BUILT, attempt=1)
        return read_ingested_records(spark, raw_folder, feed)

    raw_tables = read_tables_for_staging(spark, data_dir)
    for feed, records in run_in_parallel(spark, ingest, FEEDS).items():
        raw_tables[feed] = append_feed_records(raw_tables[feed], records)

    tables = [*warehouse_tables(), check_results_table()]
    built_tables = build_tables(raw_tables, warehouse, tables, MAX_RETRIES, run_log)
    revenue = built_tables["top_subscription_plan"]
    discounts = built_tables["avg_discount_amount_by_plan"]
    return skew_join(revenue.rows, discounts.rows, "plan", nulls_match=True)
