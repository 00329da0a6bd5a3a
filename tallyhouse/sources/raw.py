"""I/O for the raw layer: a folder of ``raw_<table>.parquet`` and ``feed_<table>.parquet`` datasets.

Each dataset may be a single file or a folder of files. A source table may also be a batch table, so
the batch loader's output can be read as a raw layer.
"""

import re
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tallyhouse.functions.numbers import as_float, as_integer
from tallyhouse.functions.times import from_epoch, parse_stamp
from tallyhouse.operators.sets import union_all
from tallyhouse.schemas import (
    FEED_SCHEMAS,
    FLOAT,
    INTEGER,
    LANDING_SCHEMA,
    RAW_SCHEMAS,
    SOURCE_TABLES,
    LOAD_TIMESTAMP_COLUMN,
    TEXT,
    build_schema,
)
from tallyhouse.session import run_in_parallel
from tallyhouse.sources.batch_table import BatchTable

_PARSERS = {INTEGER: as_integer, FLOAT: as_float}


def raw_path(folder: str, table: str) -> str:
    """Return the path of a source table under ``folder``."""
    return f"{folder}/raw_{table}.parquet"


def feed_path(folder: str, table: str) -> str:
    """Return the path of a source table's sync feed under ``folder``."""
    return f"{folder}/feed_{table}.parquet"


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a source table with its declared schema: extra columns are dropped, missing ones null.

    Any file may store numeric columns as strings. Values that cannot be parsed become null.
    """
    df = read_for_staging(spark, folder, table)
    string_fields = [
        f for f in RAW_SCHEMAS[table] if df.schema[f.name].dataType != f.dataType
    ]
    parsed_cols = {
        field.name: _PARSERS[field.dataType](df, field.name) for field in string_fields
    }
    return df.withColumns(parsed_cols) if parsed_cols else df


def read_raw_tables(
    spark: SparkSession, folder: str, tables: Iterable[str] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    """Read the given source tables (all six by default), keyed by table name."""
    return {table: read_raw(spark, folder, table) for table in tables}


def read_for_staging(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Like :func:`read_raw`, but leave numeric columns stored as strings for staging to parse."""
    path = raw_path(folder, table)
    schema = RAW_SCHEMAS[table]
    if BatchTable.exists(spark, path):
        return BatchTable(spark, path, schema).read()

    def read_files(
        paths: Sequence[str], string_cols: Collection[str] = ()
    ) -> DataFrame:
        columns = {
            f.name: TEXT if f.name in string_cols else f.dataType for f in schema
        }
        return (
            spark.read.schema(build_schema(**columns))
            .parquet(*paths)
            .selectExpr(*columns)
        )

    df = read_files([path])
    numeric_cols = frozenset(field.name for field in schema if field.dataType != TEXT)
    groups = _group_files_by_text_columns(
        spark, [unquote(file) for file in df.inputFiles()], numeric_cols
    )
    if not any(groups):
        return df
    casts = {
        name: F.col(name).cast(TEXT) for string_cols in groups for name in string_cols
    }
    return union_all(
        read_files(files, cols).withColumns(casts) for cols, files in groups.items()
    )


def read_tables_for_staging(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read all six source tables with :func:`read_for_staging`, keyed by table name."""
    return run_in_parallel(
        spark, lambda table: read_for_staging(spark, folder, table), SOURCE_TABLES
    )


def write_raw_tables(tables: Mapping[str, DataFrame], folder: str, mode: str) -> None:
    """Write source tables to a raw layer in ``overwrite`` or ``append`` mode.

    Writes are not atomic across tables, and appending the same batch twice creates duplicates.
    """

    def write_table(table: str) -> None:
        df = tables[table].select(*RAW_SCHEMAS[table].names)
        df.write.mode(mode).parquet(raw_path(folder, table))

    if tables:
        run_in_parallel(next(iter(tables.values())).sparkSession, write_table, tables)


def read_deliveries(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a feed as delivered, which may include exact duplicates."""
    reader = spark.read.schema(FEED_SCHEMAS[table])
    return reader.parquet(feed_path(folder, table), recursiveFileLookup=True)


def read_deduplicated_feed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a feed, deduplicated by ``record_id``."""
    return read_deliveries(spark, folder, table).dropDuplicates(["record_id"])


def append_feed_records(raw_df: DataFrame, feed_df: DataFrame) -> DataFrame:
    """Union a source table with its feed records, cast to the source table's schema."""
    return raw_df.unionByName(
        feed_df.select(*[F.col(c).cast(dtype) for c, dtype in raw_df.dtypes])
    )


def read_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of application batches that have landed but have not been loaded yet."""
    return spark.read.schema(LANDING_SCHEMA).parquet(f"{folder}/landing_lines.parquet")


def loaded_at(table: str) -> Column:
    """Parse the load timestamp, null if invalid. Profiles use epoch seconds, others use strings."""
    if isinstance(RAW_SCHEMAS[table][LOAD_TIMESTAMP_COLUMN].dataType, StringType):
        return parse_stamp(F.col(LOAD_TIMESTAMP_COLUMN))
    return from_epoch(F.col(LOAD_TIMESTAMP_COLUMN))


def _group_files_by_text_columns(
    spark: SparkSession, files: Sequence[str], columns: frozenset[str]
) -> dict[frozenset[str], list[str]]:
    """Group files by which of ``columns`` they store as strings.

    One Spark job reads all footers. The files are bisected recursively only if schemas conflict.
    """
    if len(files) <= 1:
        return {columns & _text_columns(spark, file): [file] for file in files}
    try:
        df = spark.read.option("mergeSchema", True).parquet(*files)
        return {
            columns
            & {name for name, dtype in df.dtypes if dtype == "string"}: list(files)
        }
    except Py4JJavaError as error:
        if "CANNOT_MERGE" not in str(error):
            raise
    # Files from the same write share a folder and a name suffix, so this sort keeps them adjacent.
    files = sorted(files, key=lambda file: (file.rpartition("/")[0], file[::-1]))
    groups = defaultdict(list)
    for half in (files[: len(files) // 2], files[len(files) // 2 :]):
        for string_cols, group_files in _group_files_by_text_columns(
            spark, half, columns
        ).items():
            groups[string_cols] += group_files
    return groups


def _text_columns(spark: SparkSession, file: str) -> set[str]:
    """Return a Parquet file's binary columns, read from its footer without running a Spark job."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(file)
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    schema = (
        reader.readFooter(spark._jsc.hadoopConfiguration(), path)
        .getFileMetaData()
        .getSchema()
    )
    return set(re.findall(r"^  \w+ binary (\w+)", schema.toString(), re.MULTILINE))
