"""DataFrame helpers for document keys, result columns and running Arrow code on executors."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyhouse.llm.arrays import SLICE_BYTES, text_slices
from tallyhouse.operators.skew import find_hot_keys
from tallyhouse.session import materialize, releasing

Batches = Iterator[pa.RecordBatch]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_UNKNOWN_SIZE = 2**63 - 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it is too small to use all cores otherwise."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    cores = spark.sparkContext.defaultParallelism
    size = estimate_input_bytes(df)
    needs_repartition = size < cores * 4 * SLICE_BYTES and len(df.inputFiles()) < cores
    return df.repartition(cores) if needs_repartition else df


def estimate_input_bytes(df: DataFrame) -> int:
    """Sum the source table sizes from plan statistics, skipping tables of unknown size."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def materialize_and_cleanup(df: DataFrame) -> DataFrame:
    """Call :func:`materialize` on ``df``, then delete its upstream shuffle files.

    Spark otherwise keeps them until the next garbage collection, and several are corpus-sized.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def compute_with_cleanup(compute: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize a computation's small result and release its large intermediate tables."""
    with releasing(keep_last=True):
        return materialize_and_cleanup(compute(*args))


def add_doc_key(docs: DataFrame) -> DataFrame:
    """Pack each document into a ``row`` struct and add a unique ``doc`` key ordered by ``doc_id``.

    Unique, non-null integer ids are used as is. Otherwise a surrogate key is generated in order of
    id (nulls last) and then text, and the result is materialized.
    """
    row = F.struct("*").alias("row")
    if isinstance(docs.schema["doc_id"].dataType, IntegralType):
        invalid_ids = (
            docs.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1")
        )
        if invalid_ids.count() == 0:
            return docs.select(row, F.col("doc_id").cast("long").alias("doc"))
    # Spark collects a sample to compute range bounds, so keep text out of the partition key. Only
    # hot ids are split further: by text, then by input partition for identical texts.
    id_order = F.asc_nulls_last("doc_id")
    hot_keys = find_hot_keys(docs, ["doc_id"])
    secondary_keys = (
        [F.when(hot_keys.is_hot(), F.struct("row.text", "task"))] if hot_keys else []
    )
    df = docs.select(row, "doc_id", F.spark_partition_id().alias("task"))
    sorted_df = df.repartitionByRange(id_order, *secondary_keys).sortWithinPartitions(
        id_order, "row.text"
    )
    return materialize_and_cleanup(
        sorted_df.select("row", F.monotonically_increasing_id().alias("doc"))
    )


def unpack_documents(df: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, replacing fields with the same name."""
    fields = [
        name for name in df.schema["row"].dataType.names if name.lower() not in results
    ]
    return df.select(
        *[F.col("row")[name].alias(name) for name in fields],
        *[result.alias(name) for name, result in results.items()],
    )


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return F.coalesce(text, F.lit(""))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc`` and binary ``text`` from the output of :func:`add_doc_key`."""
    return documents.select(
        "doc", text_or_empty("row.text").cast("binary").alias("text")
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with workers configured to execute a function from this package."""

    def apply(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()

    _configure_workers(df.sparkSession)
    return df.mapInArrow(apply, schema)


def make_text_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to a few megabytes of text at a time.

    The first argument must be the text column. Other columns are sliced at the same row boundaries.
    """

    def apply(*columns: pa.Array) -> pa.Array:
        slices = text_slices(columns[0])
        results = [
            func(*[column[row_slice] for column in columns]) for row_slice in slices
        ]
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    _configure_workers(SparkSession.active())
    # Mark as nondeterministic so Spark does not re-evaluate the UDF for a filter on its result.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def _configure_workers(spark: SparkSession) -> None:
    """Limit Python worker memory usage and add this package to the workers' ``PYTHONPATH``.

    A default-sized batch has several off-heap copies in both the JVM and Python. Using the same
    allocator for Arrow and numpy lets a worker release memory freed by either before going idle.
    Workers that share this file system can import the package even if it is not installed.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)
    environment = spark.sparkContext.environment
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if (root := str(Path(__file__).resolve().parents[2])) not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])
