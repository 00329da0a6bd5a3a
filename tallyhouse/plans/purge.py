"""Purging long-cancelled users from a stored copy of the six source tables."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import zero_if_null
from tallyhouse.models.users import current_subscriptions
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.sets import (
    create_literal_df,
    count_rows_per_table,
    count_rows_per_key,
)
from tallyhouse.schemas import SOURCE_TABLES, LOAD_TIMESTAMP_COLUMN
from tallyhouse.session import run_in_parallel, scratch_folder
from tallyhouse.sources.files import Folder
from tallyhouse.sources.raw import (
    loaded_at,
    read_raw,
    read_raw_tables,
    write_raw_tables,
)


def find_long_cancelled_users(subscriptions: DataFrame, cutoff: datetime) -> DataFrame:
    """Return users whose current subscription is a cancellation loaded before ``cutoff`` (UTC)."""
    before_cutoff = loaded_at("subscription") < F.lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    current = current_subscriptions(subscriptions, LOAD_TIMESTAMP_COLUMN)
    return current.filter((F.col("status") == "Cancelled") & before_cutoff).select(
        "user_id"
    )


def purge_cancelled_users(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    cutoff: datetime = datetime(2024, 10, 1),
) -> DataFrame:
    """Delete long-cancelled users from the working copy of the six tables in ``folder``.

    The copy is created from ``data_dir`` on first use. An interrupted purge is resumed first, for
    its original users; if it used the same cutoff, no new purge starts. Otherwise a new purge runs
    against the current data. Returns before, deleted and after counts for each table.
    """
    folder = folder or scratch_folder(spark, "working-copy")
    purge_log = Folder(spark, f"{folder}/_purge/begun")
    if not (purge_names := purge_log.names()):
        write_raw_tables(read_raw_tables(spark, data_dir), folder, "overwrite")
    else:
        last_cutoff = datetime.fromisoformat(purge_log.read(purge_names[-1])["cutoff"])
        last_purge = Purge(spark, folder, purge_names[-1], last_cutoff)
        if last_purge.finish() and last_cutoff == cutoff:
            return last_purge.report()

    name = f"{len(purge_names) + 1:08d}"
    purge_log.add(name, {"cutoff": cutoff.isoformat()})
    purge = Purge(spark, folder, name, cutoff)
    purge.finish()
    return purge.report()


class Purge:
    """A resumable purge of a folder's tables, in which each step writes a completion marker.

    The users to purge are persisted before any row is modified. Retained rows are staged and then
    used to overwrite the tables. On completion only counts remain of the purged users; no file
    contains their data.
    """

    def __init__(self, spark: SparkSession, folder: str, name: str, cutoff: datetime):
        self._spark = spark
        self._folder = folder
        self._cutoff = cutoff
        self._markers = Folder(spark, f"{folder}/_purge/{name}/done")
        self._due = f"{folder}/_purge/{name}/due"
        self._counts = f"{folder}/_purge/{name}/counts"
        # All purges share this folder, so an earlier purge cannot retain rows a later one deletes.
        self._kept = f"{folder}/_purge/kept"

    def finish(self) -> bool:
        """Run the pending steps and return whether there were any."""
        steps: dict[str, Callable[[], None]] = {
            "users": self._store_due_users,
            "counts": self._count_their_rows,
            "kept": self._set_aside_other_rows,
            "tables": self._replace_tables,
            "forgotten": self._forget_due_users,
        }
        pending = [marker for marker in steps if not self._markers.holds(marker)]
        for marker in pending:
            steps[marker]()
            self._markers.add(marker, {})
        return bool(pending)

    def report(self) -> DataFrame:
        """Return each table's row counts before and after the purge, and its deletion counts."""
        remaining = count_rows_per_table(read_raw_tables(self._spark, self._folder))
        return remaining.join(
            self._spark.read.parquet(self._counts), "table_name", "left"
        ).select(
            F.concat(F.lit("raw_"), "table_name").alias("table_name"),
            (F.col("row_count") + zero_if_null("rows")).alias("rows_before"),
            zero_if_null("rows").alias("rows_deleted"),
            zero_if_null("users").alias("users_deleted"),
            F.col("row_count").alias("rows_after"),
        )

    def _store_due_users(self) -> None:
        tables = read_raw_tables(self._spark, self._folder)
        users_to_purge = find_long_cancelled_users(tables["subscription"], self._cutoff)
        with_row_counts = users_to_purge.join(
            count_rows_per_key(tables, "user_id"), "user_id"
        )
        with_row_counts.write.mode("overwrite").parquet(self._due)

    def _count_their_rows(self) -> None:
        counts = (
            self._spark.read.parquet(self._due)
            .unpivot("user_id", list(SOURCE_TABLES), "table_name", "rows")
            .groupBy("table_name")
            .agg(
                F.sum("rows").alias("rows"),
                F.count_if(F.col("rows") > 0).alias("users"),
            )
        )
        counts.write.mode("overwrite").parquet(self._counts)

    def _set_aside_other_rows(self) -> None:
        users_to_purge = self._spark.read.schema("user_id string").parquet(self._due)

        def get_retained_rows(table: str) -> DataFrame:
            df = read_raw(self._spark, self._folder, table)
            return salted_join(df, users_to_purge, "user_id", "left_anti")

        write_raw_tables(
            run_in_parallel(self._spark, get_retained_rows, SOURCE_TABLES),
            self._kept,
            "overwrite",
        )

    def _replace_tables(self) -> None:
        write_raw_tables(
            read_raw_tables(self._spark, self._kept), self._folder, "overwrite"
        )

    def _forget_due_users(self) -> None:
        create_literal_df(self._spark, [], "user_id string").write.mode(
            "overwrite"
        ).parquet(self._due)
