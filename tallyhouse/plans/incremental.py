"""Incremental updates of stored tables from the feeds, without a full rebuild.

Each job stores its tables in ``folder``. The first call builds the initial table from the raw
layer. Every call then applies the feed files that have arrived since the previous call, and writes
rows only for the affected users.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.staging import (
    get_latest_profiles,
    profile_versions,
    stage_subscription_details,
    stage_user,
)
from tallyhouse.models.star import FACT_SCHEMA, stage_fact_inputs, transaction_facts
from tallyhouse.models.users import drop_null_user_ids
from tallyhouse.operators.joins import salted_join, skew_join
from tallyhouse.operators.sets import union_all
from tallyhouse.schemas import FEEDS
from tallyhouse.session import run_in_parallel, materialize, scratch_folder
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.raw import read_raw, read_raw_tables, append_feed_records
from tallyhouse.streaming.feeds import process_batches, read_feed_stream, get_job_folder
from tallyhouse.streaming.ingest import ingest_feed

INITIAL_BATCH = "start"


def upsert_profiles(user_table: BatchTable, versions: DataFrame, batch_id: str) -> None:
    """Upsert each user's latest profile from ``versions`` if it supersedes the stored row.

    A row is only replaced by a higher-ranked version, so an updated user can never revert to the
    initial row. The new ``action`` can therefore be derived from the stored action alone.
    """
    existing = user_table.matching(versions)
    columns = versions.columns
    # If all other columns tie, the stored row is kept because false sorts before true.
    candidates = existing.select(*columns, F.lit(False).alias("is_new")).unionByName(
        versions.withColumn("is_new", F.lit(True))
    )
    new_profiles = get_latest_profiles(candidates).filter("is_new")
    actions = existing.select("user_id", "action")
    in_initial_load = F.col("action").isin("unchanged", "updated")
    changes = skew_join(
        new_profiles, actions, "user_id", "left", nulls_match=True
    ).withColumn("action", F.when(in_initial_load, "updated").otherwise("inserted"))
    user_table.upsert(changes, batch_id)


def merge_user_updates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert synced profiles into the stored user table, ignoring stale versions.

    ``action`` describes each row relative to the initial table: inserted, updated or unchanged.
    """
    folder = get_job_folder(spark, folder, "user_updates")
    initial = stage_user(read_raw(spark, data_dir, "user")).withColumn(
        "action", F.lit("unchanged")
    )
    user_table = BatchTable(spark, f"{folder}/users", initial.schema, keys=["user_id"])
    user_table.replace(initial, INITIAL_BATCH)

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        upsert_profiles(user_table, profile_versions(batch_df), batch_id)

    process_batches(read_feed_stream(spark, data_dir, "user"), folder, upsert_batch)
    return user_table.read()


def compute_fact_changes(
    sources: Mapping[str, DataFrame], new_rows: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Return the facts that replace all stored facts of their users, and the facts to append.

    ``sources`` holds the six tables including ``new_rows``, the rows of the three feeds that are
    not yet reflected in the facts. A new profile or subscription changes a user's existing facts,
    so those are rebuilt. Users with only new purchases just have facts appended; the largest
    buyers make purchases daily.
    """
    spark = sources["user"].sparkSession
    rebuild_flags = [
        df.select("user_id", F.lit(feed != "subscription_details").alias("rebuild"))
        for feed, df in new_rows.items()
    ]
    users = (
        union_all(rebuild_flags)
        .groupBy("user_id")
        .agg(F.bool_or("rebuild").alias("rebuild"))
    )
    users = materialize(drop_null_user_ids(users))
    users_to_rebuild = users.filter("rebuild")

    def filter_to_affected_users(df: DataFrame) -> DataFrame:
        return materialize(skew_join(df, users, "user_id", "left_semi"))

    all_purchases, *lookups = stage_fact_inputs(sources)
    lookups = run_in_parallel(spark, filter_to_affected_users, lookups).values()
    new_purchases = stage_subscription_details(new_rows["subscription_details"])
    join_specs = [(all_purchases, "left_semi"), (new_purchases, "left_anti")]

    def build_facts(join_spec: tuple[DataFrame, str]) -> DataFrame:
        purchases, how = join_spec
        filtered_purchases = materialize(
            salted_join(purchases, users_to_rebuild, "user_id", how)
        )
        return transaction_facts(filtered_purchases, *lookups)

    replacements, additions = run_in_parallel(spark, build_facts, join_specs).values()
    return replacements, additions


def incremental_fact_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Refresh the stored fact table incrementally, updating only users with new records.

    Records are first ingested exactly once. All pending batches are then applied to the fact table
    in one commit, so the next call can recover from an interruption at any point.
    """
    folder = folder or scratch_folder(spark, "facts")
    sources = read_raw_tables(spark, data_dir)
    fact_table = BatchTable(spark, f"{folder}/facts", FACT_SCHEMA, keys=["user_id"])
    if not fact_table.has(INITIAL_BATCH):
        fact_table.replace(
            transaction_facts(*stage_fact_inputs(sources)), INITIAL_BATCH
        )

    ledgers = run_in_parallel(
        spark, lambda feed: ingest_feed(spark, data_dir, feed, folder), FEEDS
    )
    pending_batch_ids, new_rows = [], {}
    for feed, ledger in ledgers.items():
        batch_ids = [
            batch_id for batch_id in ledger.batches() if not fact_table.has(batch_id)
        ]
        pending_batch_ids += batch_ids
        new_rows[feed] = ledger.records_of(*batch_ids)
        sources[feed] = append_feed_records(sources[feed], ledger.records())
    if pending_batch_ids:
        replacements, additions = compute_fact_changes(sources, new_rows)
        fact_table.upsert(replacements, *pending_batch_ids, appended=additions)
    return fact_table.read()
