"""A Parquet table with atomic, idempotent batch writes.

Plain Parquet cannot be updated or overwritten atomically, so each batch is written to a new folder
and then committed through a small manifest that lists the table's folders. A job that fails before
the commit leaves the table unchanged. Concurrent writers are not supported.

The files of a keyed table are sorted by a hash bucket of the first key column. Parquet statistics
then let a small batch skip the pages that cannot contain its keys.
"""

import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.operators.joins import salted_join, skew_join
from tallyhouse.operators.sets import union_all
from tallyhouse.sources.files import Folder

# Number of parts that triggers compaction, which keeps reads cheap.
COMPACT_AT = 16

# Batches named ``<series>#<number>`` arrive in order, so each series needs only a high-water mark.
SERIES_SEPARATOR = "#"

_BUCKET, _BUCKETS = "_bucket", 2**30
_ROWS_PER_PAGE = 2_000
# Above this many buckets per batch, a pushdown filter is not worth the overhead.
_MAX_LISTED_BUCKETS = 500

_MANIFESTS = "_manifests"


@dataclass(frozen=True)
class Part:
    """A data folder written by a batch, with optional labels that readers can use for pruning."""

    batch: str
    folder: str
    replaces_keys: bool = False
    labels: Sequence[int] = ()


class BatchTable:
    """A table that supports appending batches or upserting them by ``keys``.

    Batch writes are idempotent: writing an already committed batch is a no-op.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._manifests = Folder(spark, f"{path}/{_MANIFESTS}")
        manifest_names = self._manifests.names()
        manifest = self._manifests.read(manifest_names[-1]) if manifest_names else {}
        self._version: int = manifest.get("version", 0)
        self._latest: dict[str, int] = manifest.get("latest", {})
        self.parts = [Part(**part) for part in manifest.get("parts", [])]

    @staticmethod
    def exists(spark: SparkSession, path: str) -> bool:
        """Return whether ``path`` is a batch table, rather than plain Parquet or a missing path."""
        return Folder(spark, path).holds(_MANIFESTS)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "BatchTable":
        """Open an existing table using the schema and keys in its latest manifest."""
        manifests = Folder(spark, f"{path}/{_MANIFESTS}")
        if not (manifest_names := manifests.names()):
            raise FileNotFoundError(f"{path} holds no batch table")
        manifest = manifests.read(manifest_names[-1])
        return cls(
            spark, path, StructType.fromJson(manifest["schema"]), manifest["keys"]
        )

    def has(self, batch: str) -> bool:
        """Return whether the batch has already been committed."""
        series, batch_id = _parse_batch_name(batch)
        return batch_id <= self._latest.get(series, -1)

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        if not any(part.replaces_keys for part in self.parts):
            return self.scan(self.parts)
        return self._standing(self.parts).drop("_part")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the current rows that match ``df`` on the first key column (null-safe)."""
        key = self.keys[0]
        keys_df = df.select(F.col(key).cast(self.schema[key].dataType)).distinct()
        buckets = keys_df.select(self._bucket()).take(_MAX_LISTED_BUCKETS + 1)
        predicates = ["false", *[f"{_BUCKET} = {row[0]}" for row in buckets]]
        bucket_filter = (
            " OR ".join(predicates) if len(buckets) <= _MAX_LISTED_BUCKETS else None
        )
        current_df = self._standing(self.parts, bucket_filter).drop("_part")
        return skew_join(current_df, keys_df, key, "left_semi", nulls_match=True)

    def read_parts(self, predicate: Callable[[Part], bool]) -> DataFrame:
        """Read the parts that satisfy ``predicate`` as written, without listing other folders."""
        return self.scan([part for part in self.parts if predicate(part)])

    def append(self, df: DataFrame, batch: str, labels: Collection[int] = ()) -> None:
        """Append ``df`` to the table."""
        if not self.has(batch):
            part = Part(batch, self._write(df), labels=sorted(labels))
            self.commit([*self.parts, part], batch)

    def upsert(
        self,
        df: DataFrame,
        batch: str,
        *other_batches: str,
        appended: DataFrame | None = None,
    ) -> None:
        """Upsert ``df``, replacing all rows with matching keys, and append any ``appended`` rows.

        This is merge-on-read: only the new rows are written, and superseded rows are filtered out
        at read time. Any ``other_batches`` are marked as committed along with ``batch``.
        """
        if self.has(batch):
            return
        parts = [
            *self.parts,
            Part(batch, self._write(df), replaces_keys=bool(self.parts)),
        ]
        if appended is not None:
            parts.append(Part(batch, self._write(appended)))
        self.commit(parts, batch, *other_batches)
        self.fold()

    def fold(self) -> None:
        """Compact the delta parts at ``COMPACT_AT`` parts, discarding their batch names and labels.

        The base part is rewritten only once the deltas reach half its size, so the amortized cost
        scales with batch size rather than table size.
        """
        if len(self.parts) < COMPACT_AT:
            return
        sizes = [
            Folder(self.spark, self._path_of(part.folder)).size() for part in self.parts
        ]
        (base, *deltas), batch = self.parts, self.parts[-1].batch
        if 2 * sum(sizes[1:]) >= sizes[0]:
            self.commit([Part(batch, self._write(self.read()))])
            return
        df = self._standing(deltas)
        is_upsert = F.col("_part").isin(
            [i for i, part in enumerate(deltas) if part.replaces_keys]
        )
        compacted = [Part(batch, self._write(df.filter(~is_upsert)))]
        if any(part.replaces_keys for part in deltas):
            compacted.insert(
                0, Part(batch, self._write(df.filter(is_upsert)), replaces_keys=True)
            )
        self.commit([base, *compacted])

    def compact(self) -> None:
        """Rewrite the table with any upserts applied, so reads are a plain scan with no join."""
        if any(part.replaces_keys for part in self.parts):
            self.commit([Part(self.parts[-1].batch, self._write(self.read()))])

    def replace(self, df: DataFrame, batch: str) -> None:
        """Overwrite the table with ``df``."""
        if not self.has(batch):
            self.commit([Part(batch, self._write(df))], batch)

    def accumulate(self, df: DataFrame, groups: Sequence[str], batch: str) -> None:
        """Merge ``df`` into a small aggregate table, summing all columns except ``groups``."""
        sums = [
            F.sum(name).alias(name) for name in self.schema.names if name not in groups
        ]
        self.replace(self.read().unionByName(df).groupBy(*groups).agg(*sums), batch)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted folders, which are safe to delete while no job runs."""
        referenced = {part.folder.partition("/")[0] for part in self.parts}
        folders = Folder(self.spark, f"{self.path}/parts").names()
        return [
            f"{self.path}/parts/{folder}"
            for folder in folders
            if folder not in referenced
        ]

    def write_by_label(
        self, df: DataFrame, label: Column, batch: str, max_rows: int = 0
    ) -> list[Part]:
        """Write one part per integer ``label``, with at most ``max_rows`` rows per file if set.

        The new parts are not visible until they are passed to :meth:`commit`.
        """
        folder = self._new_folder()
        writer = df.select(*self.schema.names, label.alias("label")).write.partitionBy(
            "label"
        )
        writer.option("maxRecordsPerFile", max_rows).parquet(self._path_of(folder))
        names = Folder(self.spark, self._path_of(folder)).names()
        return [
            Part(batch, f"{folder}/{n}", labels=[int(n.removeprefix("label="))])
            for n in names
        ]

    def commit(self, parts: list[Part], *new_batches: str) -> None:
        """Atomically commit a new table version consisting of the already written ``parts``."""
        version = self._version + 1
        latest_batch_ids = self._latest | dict(
            sorted(map(_parse_batch_name, new_batches))
        )
        manifest = {
            "version": version,
            "schema": self.schema.jsonValue(),
            "keys": self.keys,
            "latest": latest_batch_ids,
            "parts": [asdict(part) for part in parts],
        }
        self._manifests.add(f"{version:08d}.json", manifest)
        self._version, self._latest, self.parts = version, latest_batch_ids, parts

    def scan(
        self, parts: Sequence[Part], bucket_filter: str | None = None
    ) -> DataFrame:
        """Read ``parts`` without applying upserts, optionally filtered by a bucket predicate."""
        if not parts:
            columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).filter(F.lit(False)).select(*columns)
        folders = [self._path_of(part.folder) for part in parts]
        if bucket_filter is None:
            return self.spark.read.schema(self.schema).parquet(*folders)
        schema = StructType([*self.schema]).add(_BUCKET, "integer")
        return (
            self.spark.read.schema(schema)
            .parquet(*folders)
            .filter(bucket_filter)
            .drop(_BUCKET)
        )

    def _standing(
        self, parts: Sequence[Part], bucket_filter: str | None = None
    ) -> DataFrame:
        """Merge consecutive parts, dropping superseded rows and adding a ``_part`` index column."""
        part_dfs = [self.scan([part], bucket_filter) for part in parts] or [
            self.scan([])
        ]
        indexed_dfs = [
            df.withColumn("_part", F.lit(i)) for i, df in enumerate(part_dfs)
        ]
        upserts = [i for i, part in enumerate(parts) if part.replaces_keys and i]
        if not upserts:
            return union_all(indexed_dfs)
        last_upsert_df = (
            union_all(indexed_dfs[i] for i in upserts)
            .groupBy(*self.keys)
            .agg(F.max("_part").alias("_last"))
        )
        older_df = union_all(indexed_dfs[: upserts[-1]])
        newer_dfs = indexed_dfs[upserts[-1] :]
        joined_df = salted_join(
            older_df, last_upsert_df, self.keys, "left", nulls_match=True
        )
        current_df = joined_df.filter(
            F.col("_last").isNull() | (F.col("_part") >= F.col("_last"))
        )
        return union_all([current_df.drop("_last"), *newer_dfs])

    def _write(self, df: DataFrame) -> str:
        folder = self._new_folder()
        df = df.to(self.schema.toNullable())
        writer = df.write
        if self.keys:
            writer = (
                df.withColumn(_BUCKET, self._bucket())
                .sortWithinPartitions(_BUCKET)
                .write
            )
            writer = writer.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
        writer.parquet(self._path_of(folder))
        return folder

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), _BUCKETS).cast("int")

    def _new_folder(self) -> str:
        return f"{self._version + 1:08d}-{uuid.uuid4().hex[:8]}"

    def _path_of(self, folder: str) -> str:
        return f"{self.path}/parts/{folder}"


def _parse_batch_name(batch: str) -> tuple[str, int]:
    series, _, batch_id = batch.partition(SERIES_SEPARATOR)
    return series, int(batch_id or 0)
