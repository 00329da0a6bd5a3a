"""Rule-based detection of user IDs that likely belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.text import full_name
from tallyhouse.models.staging import stage_user_columns
from tallyhouse.operators.similarity import find_similar_id_pairs
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.session import materialize
from tallyhouse.sources.raw import read_raw


def duplicate_user_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all user pairs with the same birth date and zip code, and names within edit distance 2.

    Distinct names are compared once and the matches are expanded back to user IDs, so only the
    output can grow quadratically with the size of a birth date and zip code block.
    """
    blocking_keys = ["date_of_birth", "zip_code"]
    profiles = stage_user_columns(
        read_raw(spark, data_dir, "user"),
        ["user_id", "first_name", "last_name", *blocking_keys],
    )
    name = full_name(F.col("first_name"), F.col("last_name")).alias("text")
    users = materialize(
        profiles.dropna().select(F.col("user_id").alias("id"), *blocking_keys, name)
    )
    return find_similar_id_pairs(
        users, blocking_keys, find_hot_keys(users, blocking_keys)
    ).selectExpr("a AS user_id_a", "b AS user_id_b", "bigint(edits) AS name_distance")
