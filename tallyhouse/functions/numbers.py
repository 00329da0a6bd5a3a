"""Conversion of strings to bigints and doubles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType

_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"
_FLOAT_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"


def parse_integer(text: Column) -> Column:
    """Parse a decimal string as a bigint, rounding ties away from zero; null if invalid."""
    rounded = F.trim(text).try_cast("decimal(38,0)").try_cast("bigint")
    return F.when(text.rlike(_DECIMAL_PATTERN), rounded)


def parse_float(text: Column) -> Column:
    """Parse decimal or scientific notation as a double; null otherwise, including for ``NaN``."""
    return F.when(text.rlike(_FLOAT_PATTERN), text.try_cast("double"))


def as_integer(rows: DataFrame, name: str, strict: bool = False) -> Column:
    """Cast the numeric or string column ``name`` to bigint.

    Invalid values become null, or fail the job if ``strict`` is set.
    """
    value = F.col(name)
    data_type = rows.schema[name].dataType
    if isinstance(data_type, StringType):
        return _validate_number(name, parse_integer(value), strict)
    if isinstance(data_type, FractionalType):
        return _validate_number(name, F.round(value).try_cast("bigint"), strict)
    return value.cast("bigint").alias(name)


def as_float(rows: DataFrame, name: str, strict: bool = False) -> Column:
    """Cast column ``name`` to double, handling invalid strings as :func:`as_integer` does."""
    if isinstance(rows.schema[name].dataType, StringType):
        return _validate_number(name, parse_float(F.col(name)), strict)
    return F.col(name).cast("double").alias(name)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to the range [``low``, ``high``], preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def _validate_number(name: str, number: Column, strict: bool) -> Column:
    if strict:
        # Omit the value from the message: these columns hold account numbers and security codes.
        error = F.raise_error(f"Column {name} holds a value that is no number")
        number = F.coalesce(number, F.when(F.col(name).isNotNull(), error))
    return number.alias(name)
