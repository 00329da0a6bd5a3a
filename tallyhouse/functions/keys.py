"""Deterministic hash keys that are stable across sessions and tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, TimestampNTZType

from tallyhouse.functions.times import format_stamp_millis

# Null placeholder and value separator used to build surrogate keys.
# Changing either breaks compatibility with existing keys.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"
SEPARATOR = "-"


def surrogate_key(df: DataFrame, *columns: str) -> Column:
    """Return the MD5 hash of the given columns formatted as strings; never null.

    Timestamps use millisecond precision, and floats use six decimal places with no exponent.
    """
    parts = [
        _format_key_part(F.col(name), df.schema[name].dataType) for name in columns
    ]
    return F.md5(
        F.concat_ws(
            SEPARATOR, *[F.coalesce(part, F.lit(NULL_PLACEHOLDER)) for part in parts]
        )
    )


def pseudonymize(value: Column, secret: str) -> Column:
    """Mask a value as the SHA-256 of ``secret:value``, usable as a join key; preserves nulls."""
    return F.sha2(F.concat(F.lit(f"{secret}:"), value), 256)


def _format_key_part(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampNTZType):
        return format_stamp_millis(value)
    if isinstance(data_type, (DoubleType, FloatType)):
        overflow_fallback = F.when(value.isNotNull(), F.format_string("%.6f", value))
        return F.coalesce(
            value.try_cast("decimal(38,6)").cast("string"), overflow_fallback
        )
    return value.cast("string")
