"""Session setup, shared scratch space and concurrent submission of Spark jobs."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")
CleanupCallback = Callable[[], object]

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    # Joins rely on adaptive query execution (AQE) to split skewed partitions; keep it enabled.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A refresh generates more classes than the default cache size of 100, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression takes longer than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_CLEANUP_CALLBACKS: WeakKeyDictionary[DataFrame, CleanupCallback] = WeakKeyDictionary()
_SCOPE_STATE = threading.local()


def start_session(
    app_name: str = "tallyhouse", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Master, memory and catalog settings come from spark-submit."""
    conf = SparkConf().setAll(list({**SESSION_SETTINGS, **(settings or {})}.items()))
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
    return spark.sparkContext.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory, grouped by application ID for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/tallyhouse/{app_id}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back to truncate lineage.

    The result survives executor loss, supports column pruning and provides accurate size statistics
    for join planning. Its files are deleted by :func:`release` or on application exit.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "rows")
    cleanup = write_new_folder(rows.write, path, temporary=True)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _CLEANUP_CALLBACKS[materialized_df] = cleanup
    getattr(_SCOPE_STATE, "tables", []).append(materialized_df)
    return materialized_df


def write_new_folder(
    writer: DataFrameWriter, path: str, temporary: bool = False
) -> CleanupCallback:
    """Write a new Parquet directory and return a callback that deletes it.

    The write fails if ``path`` exists, so cleanup never deletes pre-existing data. If
    ``temporary`` is true, the directory is also deleted on application exit.
    """
    writer.mode("errorifexists").parquet(path)
    spark = SparkSession.active()
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if temporary:
        fs.deleteOnExit(hadoop_path)
    return partial(fs.delete, hadoop_path, True)


def release(*tables: DataFrame) -> None:
    """Delete the files backing tables from :func:`materialize`. They must not be read again."""
    for table in tables:
        if cleanup := _CLEANUP_CALLBACKS.pop(table, None):
            cleanup()


@contextmanager
def releasing(keep_last: bool = False) -> Iterator[None]:
    """On exit, release the tables that the current thread materialized within this scope.

    With ``keep_last``, the last table is kept as the result and passed to any enclosing scope.
    """
    is_outermost = not hasattr(_SCOPE_STATE, "tables")
    tables = _SCOPE_STATE.tables = [] if is_outermost else _SCOPE_STATE.tables
    scope_slice = slice(len(tables), -1 if keep_last else None)
    try:
        yield
    finally:
        release(*tables[scope_slice])
        del tables[scope_slice]
        if is_outermost:
            del _SCOPE_STATE.tables


def write_and_count(
    rows: DataFrame, write_fn: Callable[[DataFrame], DataFrame] = materialize
) -> tuple[DataFrame, int]:
    """Apply ``write_fn`` to ``rows``; return its result and the row count observed on write."""
    observation = Observation()
    written_df = write_fn(rows.observe(observation, F.count("*").alias("rows")))
    return written_df, observation.get["rows"]


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so small tables don't leave executors idle.

    Waits for all actions to finish before raising the first failure, if any.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
