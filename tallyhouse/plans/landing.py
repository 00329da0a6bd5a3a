"""Loading the application's batch files into the six source tables.

A landed file contains JSON lines, each with a ``line_id``, the ``batch_at`` timestamp of its load,
the target ``table_name`` and the record itself as ``line_text``.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.functions.json_text import json_integer, json_number, json_object
from tallyhouse.schemas import FLOAT, INTEGER, LANDING_SCHEMA, RAW_SCHEMAS, TEXT
from tallyhouse.session import run_in_parallel, materialize, scratch_folder
from tallyhouse.sources.batch_table import BatchTable
from tallyhouse.sources.raw import raw_path, read_landing_lines
from tallyhouse.streaming.feeds import RecordLedger, process_batches, read_file_stream

OUTCOMES = ("appended", "unknown_table", "bad_json", "bad_type")
QUARANTINE = "quarantine"

_LINE_COLUMNS = (
    "line_id bigint, batch_at timestamp_ntz, table_name string, outcome string"
)
_QUARANTINE_SCHEMA = f"{_LINE_COLUMNS}, line_text string"
_LEDGER_SCHEMA = f"{_LINE_COLUMNS}, user_id string"
_NUMBER_PARSERS = {INTEGER: json_integer, FLOAT: json_number}


def land_lines(lines: DataFrame, landing: str) -> None:
    """Append batch lines to the landing folder as new JSON files."""
    writer = lines.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
    writer.json(landing, mode="append")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``outcome``, ``fields`` and ``user_id``; keep ``line_text`` only for rejected lines."""
    table = F.col("table_name")
    fields = F.col("fields")
    outcome = F.when(~table.isin(*RAW_SCHEMAS), "unknown_table").when(
        fields.isNull(), "bad_json"
    )
    for name, schema in RAW_SCHEMAS.items():
        numeric_fields = [f for f in schema if f.dataType != TEXT]
        type_errors = [
            fields[f.name].isNotNull() & _parse_field(f).isNull()
            for f in numeric_fields
        ]
        table_outcome = F.when(reduce(or_, type_errors), "bad_type").otherwise(
            "appended"
        )
        outcome = outcome.when(table == name, table_outcome)
    return (
        lines.withColumn("fields", json_object(F.col("line_text")))
        .withColumn("outcome", outcome.otherwise("unknown_table"))
        .withColumn("user_id", F.when(_is_appended(), fields["user_id"]))
        .withColumn("line_text", F.when(~_is_appended(), F.col("line_text")))
    )


def get_target_tables(spark: SparkSession, target: str) -> dict[str, BatchTable]:
    """Return the six source tables and the quarantine table, keyed by name.

    Other jobs can read ``target`` as a raw layer.
    """
    tables = {
        t: BatchTable(spark, raw_path(target, t), RAW_SCHEMAS[t]) for t in RAW_SCHEMAS
    }
    return tables | {
        QUARANTINE: BatchTable(spark, f"{target}/{QUARANTINE}", _QUARANTINE_SCHEMA)
    }


def load_landed(spark: SparkSession, landing: str, target: str) -> DataFrame:
    """Append valid records from newly landed files to their tables and quarantine the rest.

    No line is loaded twice, even if the job was interrupted or the line was redelivered. Returns
    outcome counts for all lines processed so far, per load and table.
    """
    tables = get_target_tables(spark, target)
    stream = read_file_stream(spark, landing, LANDING_SCHEMA, "json")
    state_dir = f"{target}/progress"
    ledger = RecordLedger(
        spark, state_dir, StructType.fromDDL(_LEDGER_SCHEMA), ["line_id"], "batch_at"
    )

    def load_batch(batch_df: DataFrame, batch_id: str) -> None:
        if ledger.has(batch_id):
            return
        new_lines, days = ledger.unseen(batch_df)
        # Sort so that each table's writer can skip most of each file.
        lines = materialize(
            classify_lines(new_lines).sortWithinPartitions("outcome", "table_name")
        )
        run_in_parallel(
            spark,
            lambda name: tables[name].append(_select_table_rows(name, lines), batch_id),
            tables,
        )
        ledger.add(lines, days, batch_id)
        run_in_parallel(spark, lambda table: table.fold(), [ledger, *tables.values()])

    process_batches(stream, state_dir, load_batch)
    user_count = F.count_distinct("user_id").alias("users")
    counts = [
        F.count_if(F.col("outcome") == outcome).alias(outcome) for outcome in OUTCOMES
    ]
    return ledger.records().groupBy("batch_at", "table_name").agg(*counts, user_count)


def load_source_batches(
    spark: SparkSession,
    data_dir: str,
    landing: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Write the pending batch lines in ``data_dir`` to the landing folder and load them."""
    landing = landing or scratch_folder(spark, "landing")
    land_lines(read_landing_lines(spark, data_dir), landing)
    return load_landed(spark, landing, target or scratch_folder(spark, "sources"))


def _select_table_rows(table: str, lines: DataFrame) -> DataFrame:
    if table == QUARANTINE:
        return lines.filter(~_is_appended())
    valid_lines = lines.filter(_is_appended() & (F.col("table_name") == table))
    return valid_lines.select(
        *[_parse_field(f).alias(f.name) for f in RAW_SCHEMAS[table]]
    )


def _parse_field(field: StructField) -> Column:
    raw_value = F.col("fields")[field.name]
    return (
        raw_value
        if field.dataType == TEXT
        else _NUMBER_PARSERS[field.dataType](raw_value)
    )


def _is_appended() -> Column:
    return F.col("outcome") == "appended"
