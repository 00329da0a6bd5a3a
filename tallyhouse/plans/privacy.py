"""Restricted copies of the data: PII-masked users for analysts and a sample for developers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.keys import pseudonymize
from tallyhouse.functions.text import email_domain
from tallyhouse.functions.times import parse_date
from tallyhouse.models.staging import PII_COLUMNS, stage_user_columns
from tallyhouse.models.users import drop_null_user_ids
from tallyhouse.operators.sets import count_rows_per_key
from tallyhouse.session import scratch_folder
from tallyhouse.sources.raw import read_raw, read_raw_tables, write_raw_tables
from tallyhouse.sources.warehouse import Warehouse

ANALYSTS = "analysts"

_SUBSET_COUNTS = {
    "user_rows": "user",
    "bank_rows": "bank",
    "card_rows": "credit_card",
    "stripe_rows": "stripe",
    "subscription_rows": "subscription",
    "detail_rows": "subscription_details",
}


def mask_users(users: DataFrame, secret: str) -> DataFrame:
    """Return the user dimension with a keyed hash as the id and no names or contact details."""
    return users.select(
        pseudonymize(F.col("user_id"), secret).alias("user_key"),
        email_domain(F.col("email")).alias("email_domain"),
        F.year(parse_date(F.col("date_of_birth"))).cast("bigint").alias("birth_year"),
        "gender",
        "role",
    )


def publish_masked_users(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    secret: str = "example",
) -> DataFrame:
    """Publish the masked user dimension in a separate layer that analysts can be granted access to.

    Anyone who knows ``secret`` can test guessed ids against the keys, so override the default.
    """
    users = stage_user_columns(read_raw(spark, data_dir, "user"), PII_COLUMNS)
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.save(mask_users(users, secret), "masked_user", ANALYSTS)


def create_dev_subset(
    spark: SparkSession, data_dir: str, folder: str | None = None, fraction: float = 0.1
) -> DataFrame:
    """Copy a ``fraction`` of the users, with all their rows, to a raw layer for development.

    Sampling uses a hash of the user id, so it is consistent across tables and reruns without a
    join. Returns the number of copied rows per user.
    """
    folder = folder or scratch_folder(spark, "subset")
    # The hash is uniformly distributed between -2**63 and 2**63.
    in_sample = F.xxhash64("user_id") / 2.0**64 + 0.5 <= fraction
    raw_tables = read_raw_tables(spark, data_dir)
    subsets = {
        table: drop_null_user_ids(df).filter(in_sample)
        for table, df in raw_tables.items()
    }
    write_raw_tables(subsets, folder, "overwrite")
    copied = read_raw_tables(spark, folder)
    return count_rows_per_key(
        {name: copied[table] for name, table in _SUBSET_COUNTS.items()}, "user_id"
    )
