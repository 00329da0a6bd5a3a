"""Graph analysis of users linked by shared cards, bank accounts or social insurance numbers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.models.users import drop_null_user_ids
from tallyhouse.operators import graph
from tallyhouse.operators.sets import union_all, distinct_keys
from tallyhouse.session import materialize
from tallyhouse.sources.raw import read_raw, read_raw_tables

IDENTIFIERS = {
    "credit_card": "credit_card_number",
    "bank": "iban",
    "user": "social_insurance_number",
}


def build_identifier_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build bipartite edges from each user (``node``) to all their non-empty identifiers (``hub``).

    The result is materialized because every caller reads it multiple times.
    """

    def read_links(table: str, column: str) -> DataFrame:
        df = drop_null_user_ids(read_raw(spark, data_dir, table)).filter(
            F.col(column) != ""
        )
        # Use the table name as a suffix because sorting is faster when prefixes differ.
        hub = F.concat(column, F.lit(f" {table}"))
        return df.select(F.col("user_id").alias("node"), hub.alias("hub"))

    return materialize(
        union_all(read_links(*identifier) for identifier in IDENTIFIERS.items())
    )


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into connected components by shared identifiers, keyed by the minimum user ID."""
    users = distinct_keys(
        read_raw_tables(spark, data_dir, IDENTIFIERS).values(), "user_id"
    )
    components = graph.connected_components(
        graph.build_spanning_edges(build_identifier_links(spark, data_dir))
    )
    return users.join(
        components.withColumnRenamed("node", "user_id"), "user_id", "left"
    ).select(
        "user_id",
        F.coalesce("component", "user_id").alias("group_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
    )


def hops_from_blocked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-identifier hops from each user to the nearest user who was ever blocked."""
    subscriptions = drop_null_user_ids(read_raw(spark, data_dir, "subscription"))
    blocked_users = subscriptions.filter(
        F.col("status") == "Blocked"
    ).withColumnRenamed("user_id", "node")
    distances = graph.shortest_distances(
        blocked_users, build_identifier_links(spark, data_dir)
    )
    return distances.withColumnsRenamed(
        {"node": "user_id", "nearest": "nearest_blocked"}
    )


def account_risk_scores(
    spark: SparkSession, data_dir: str, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Score each user from 0 to 1 by propagating risk from blocked users via shared identifiers."""
    statuses = read_raw(spark, data_dir, "subscription").select("user_id", "status")
    identifier_users = [
        df.select("user_id", F.lit(None).alias("status"))
        for df in read_raw_tables(spark, data_dir, IDENTIFIERS).values()
    ]
    seeds = (
        drop_null_user_ids(union_all([statuses, *identifier_users]))
        .groupBy(F.col("user_id").alias("node"))
        .agg(F.bool_or(F.col("status").eqNullSafe("Blocked")).alias("blocked"))
        .withColumn("seed", F.col("blocked").cast("double"))
    )
    scores = graph.propagate_scores(
        seeds, build_identifier_links(spark, data_dir), iterations, damping
    )
    return scores.select(
        F.col("node").alias("user_id"), "blocked", F.col("score").alias("risk")
    )
