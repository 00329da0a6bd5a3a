"""Tables maintained incrementally from the subscription change stream.

Each job stores its checkpoint and tables in a subdirectory of ``folder``; rerun it with the same
folder to process newly arrived records. A job returns the current result, or runs continuously if
``trigger_interval`` is set.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.times import DAY
from tallyhouse.models.users import drop_null_user_ids
from tallyhouse.operators.joins import salted_join
from tallyhouse.operators.sets import stack
from tallyhouse.operators.temporal import count_events_within
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.streaming.feeds import (
    RecordLedger,
    process_batches,
    process_new_records,
    read_feed_stream,
    get_job_folder,
)

_CURRENT_SCHEMA = """user_id string, record_id bigint, written_at timestamp_ntz,
    subscription_id bigint, plan string, status string, payment_method string,
    versions bigint, ever_cancelled boolean"""
_ACTIVATION_SCHEMA = """record_id bigint, user_id string, plan string, written_at timestamp_ntz,
    purchases bigint, first_purchase_at timestamp_ntz"""


def stream_current_subscription(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Maintain each user's latest subscription; late-arriving records never overwrite newer ones."""
    folder = get_job_folder(spark, folder, "current_subscription")
    current_table = BatchTable(
        spark, f"{folder}/current", _CURRENT_SCHEMA, keys=["user_id"]
    )
    version_columns = [
        "written_at",
        "record_id",
        "subscription_id",
        "plan",
        "status",
        "payment_method",
    ]

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        incoming_df = batch_df.withColumns(
            {
                "versions": F.lit(1),
                "ever_cancelled": F.col("status").eqNullSafe("Cancelled"),
            }
        )
        existing_df = current_table.matching(batch_df)
        merged_df = (
            existing_df.unionByName(incoming_df)
            .groupBy("user_id")
            .agg(
                F.max(F.struct(*version_columns)).alias("latest"),
                F.sum("versions").alias("versions"),
                F.bool_or("ever_cancelled").alias("ever_cancelled"),
            )
        )
        current_table.upsert(merged_df.select("*", "latest.*"), batch_id)

    changes_df = drop_null_user_ids(read_feed_stream(spark, data_dir, "subscription"))
    changes_df = changes_df.withColumnRenamed("id", "subscription_id").select(
        "user_id", *version_columns
    )
    process_new_records(changes_df, folder, upsert_batch, trigger_interval)
    return current_table.read()


def stream_subscription_first_purchase(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Count the user's purchases in the 24 hours after each activation.

    Either feed may lag behind the other, so each micro-batch recomputes every activation it can
    affect: those for the batch's users, on each of the batch's dates and the preceding day.
    """
    folder = get_job_folder(spark, folder, "first_purchase")
    results_table = BatchTable(
        spark, f"{folder}/activations", _ACTIVATION_SCHEMA, keys=["record_id"]
    )
    columns = ["record_id", "user_id", "plan", "written_at"]
    activations_df = read_feed_stream(spark, data_dir, "subscription").filter(
        F.col("status") == "Active"
    )
    purchases_df = read_feed_stream(spark, data_dir, "subscription_details").withColumn(
        "plan", F.lit(None)
    )
    stream_df = stack(
        {
            "activation": activations_df.select(*columns),
            "purchase": purchases_df.select(*columns),
        },
        "kind",
    )
    ledger = RecordLedger(
        spark, folder, stream_df.schema, identity=["kind", "record_id"]
    )

    def upsert_batch(batch_df: DataFrame, batch_id: str) -> None:
        users_df = ledger.admit(batch_df, batch_id).select("user_id").distinct()

        def read_user_records(kind: str, day_offsets: list[int]) -> DataFrame:
            days = {
                day + offset
                for day in ledger.days_of(batch_id)
                for offset in day_offsets
            }
            records_df = (
                ledger.records_on(days).filter(F.col("kind") == kind).drop("kind")
            )
            return salted_join(
                records_df, users_df, "user_id", "left_semi", nulls_match=True
            )

        anchors_df = read_user_records("activation", [-1, 0])
        events_df = read_user_records("purchase", [-1, 0, 1])
        counts_df = count_events_within(
            anchors_df, events_df, "user_id", "written_at", "record_id", DAY
        )
        column_renames = {"events": "purchases", "first_event_at": "first_purchase_at"}
        results_table.upsert(counts_df.withColumnsRenamed(column_renames), batch_id)
        ledger.fold()

    process_batches(stream_df, folder, upsert_batch, trigger_interval)
    return results_table.read()
