"""The warehouse data dictionary."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.sets import create_literal_df
from tallyhouse.plans.refresh import WORKING_LAYER, build_tables, warehouse_tables
from tallyhouse.quality.declared import STAR_KEYS
from tallyhouse.sources.raw import read_tables_for_staging
from tallyhouse.sources.warehouse import QUALITY, Warehouse

_SCHEMA = """layer string, table_name string, column_name string, position bigint,
    data_type string, declared_key boolean, row_count bigint, description string"""


def document_warehouse(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild the sixteen tables and save the catalog metadata for each of their columns.

    ``description`` states the table's grain. ``declared_key`` marks a column that the quality
    checks expect to be unique and non-null, whether or not it actually is.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    tables = warehouse_tables()
    built_tables = build_tables(
        read_tables_for_staging(spark, data_dir), warehouse, tables
    )
    entries = []
    for table in (table for table in tables if table.layer != WORKING_LAYER):
        full_name = warehouse.full_name(table.name, table.layer)
        table_metadata = (
            built_tables[table.name].row_count,
            spark.catalog.getTable(full_name).description,
        )
        for position, (column, dtype) in enumerate(
            spark.table(full_name).dtypes, start=1
        ):
            is_key = STAR_KEYS.get(table.name) == column
            entries.append(
                (
                    table.layer,
                    table.name,
                    column,
                    position,
                    dtype,
                    is_key,
                    *table_metadata,
                )
            )
    return warehouse.save(
        create_literal_df(spark, entries, _SCHEMA), "data_dictionary", QUALITY
    )
