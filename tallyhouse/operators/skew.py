"""Detection and salting of hot keys that are too large for one task."""

import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.session import get_shuffle_partitions

HOT_KEY_SETTING = "spark.tallyhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 25_000

SALT = "_salt"

# Key sizes are estimated from a sample in which a key at the threshold has about this many rows.
# The estimate affects only how work is distributed, never the result.
_SAMPLED_ROWS = 250


@dataclass(frozen=True)
class HotKeys:
    """The hot key hashes for a set of columns, each with its number of salt buckets."""

    columns: Sequence[str]
    parts_by_hash: Mapping[int, int]
    salt: str = SALT

    def is_hot(self) -> Column:
        """Return whether a row has a hot key; never null."""
        return self._hashed_to(self.parts_by_hash)

    def salted(self, df: DataFrame) -> DataFrame:
        """Add a salt column that assigns each row to one of its key's salt buckets."""
        # A row's content and input partition id are stable across task retries, and hashing both
        # distributes even exact duplicates. Spark cannot hash map columns.
        hashable_cols = [name for name, dtype in df.dtypes if "map<" not in dtype]
        bucket = F.pmod(
            F.xxhash64(*hashable_cols, F.spark_partition_id()), self._parts()
        )
        return df.withColumn(
            self.salt, F.when(self.is_hot(), bucket).otherwise(0).cast("int")
        )

    def replicated(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt of its key, for joining with :meth:`salted` rows."""
        return df.withColumn(
            self.salt, F.explode(F.sequence(F.lit(0), self._parts() - 1))
        )

    def _parts(self) -> Column:
        """Return the number of salt buckets for a row's key: 1 unless the key is hot."""
        result = F.lit(1)
        for salt_count in set(self.parts_by_hash.values()):
            hashes = [
                h for h, count in self.parts_by_hash.items() if count == salt_count
            ]
            result = F.when(self._hashed_to(hashes), salt_count).otherwise(result)
        return result

    def _hashed_to(self, hashes: Iterable[int]) -> Column:
        return F.xxhash64(*self.columns).isin(*hashes)


def hot_key_rows(spark: SparkSession) -> int:
    """Return the session's row count threshold above which a key is considered hot."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys estimated to exceed ``spark.tallyhouse.hotKeyRows`` rows, or None.

    This runs one job, which reads only the key columns. With P shuffle partitions, at most the P
    largest keys are returned; any other key has less than 1/P of the rows, the share that every
    task gets anyway.
    """
    spark = df.sparkSession
    threshold = hot_key_rows(spark)
    fraction = min(1.0, _SAMPLED_ROWS / threshold)
    n_partitions = get_shuffle_partitions(spark)
    top_keys = (
        df.select(*keys)
        .sample(fraction, seed=0)
        .groupBy(F.xxhash64(*keys).alias("hash"))
        .agg((F.count("*") / fraction).alias("rows"))
        .filter(F.col("rows") > threshold)
        .orderBy(F.desc("rows"))
        .take(n_partitions)
    )
    return (
        HotKeys(keys, compute_salt_counts(spark, dict(top_keys))) if top_keys else None
    )


def compute_salt_counts(
    spark: SparkSession, sizes: Mapping[int, float], per_task: int = 4
) -> dict[int, int]:
    """Compute each key's salt count from its size, totalling up to a few times ``per_task`` per task.

    Counts are rounded up to powers of two to keep the generated CASE expression small.
    """
    even_share = sum(sizes.values()) / (per_task * get_shuffle_partitions(spark))
    rows_per_bucket = max(hot_key_rows(spark), even_share)
    return {
        key: 2 ** math.ceil(math.log2(max(size / rows_per_bucket, 1)))
        for key, size in sizes.items()
    }
