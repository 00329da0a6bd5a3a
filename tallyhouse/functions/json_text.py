"""Strict parsing of JSON objects with an unknown schema."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_INTEGER_PATTERN = r"-?(0|[1-9][0-9]*)"
_NUMBER_PATTERN = rf"{_INTEGER_PATTERN}(\.[0-9]+)?([eE][+-]?[0-9]+)?"
_NEXT_NUMBER_PATTERN = (
    rf'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)({_NUMBER_PATTERN})(?=\s*[,}}\]])'
)


def json_object(text: Column) -> Column:
    """Parse the top-level fields into a string map; null unless ``text`` is exactly one object.

    Non-string values are returned as JSON text. Numbers are preserved verbatim at any depth.
    """
    # Spark would reformat numbers as doubles, so quote them before parsing. Each is wrapped in two
    # markers that contain the input's hash and therefore cannot occur in the input.
    start_marker, end_marker = [
        F.concat(F.lit(char), F.hex(F.xxhash64(text)), F.lit(char)) for char in "<>"
    ]
    replacement = F.concat(
        F.lit('$1"'), start_marker, F.lit("$2"), end_marker, F.lit('"')
    )
    fields = _parse_single_object(
        F.regexp_replace(text, _NEXT_NUMBER_PATTERN, replacement)
    )

    def strip_markers(_: Column, value: Column) -> Column:
        quote = F.lit('"')
        for marker in (
            F.concat(quote, start_marker),
            F.concat(end_marker, quote),
            start_marker,
            end_marker,
        ):
            value = F.replace(value, marker)
        return value

    return F.transform_values(fields, strip_markers)


def _parse_single_object(text: Column) -> Column:
    # Spark stops parsing after the first value and ignores trailing content. To detect that, parse
    # the input as the first element of an array whose second element is a sentinel that the input
    # cannot contain: its own hash.
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"end":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)

    def extract_object(elements: Column) -> Column:
        return F.when(F.get(elements, 1)["end"] == sentinel, F.get(elements, 0))

    # Bind the array to a lambda argument so Spark parses it once rather than once per reference.
    return F.get(F.transform(F.array(parsed), extract_object), 0)


def json_field_types(text: Column) -> Column:
    """Return (field_name, json_type) per top-level field; null unless ``text`` is one object."""
    # Adding a space after every quote keeps the JSON valid and prefixes each string with a space,
    # which distinguishes "12" from 12 once both are parsed as strings.
    marked_fields = _parse_single_object(F.replace(text, F.lit('"'), F.lit('" ')))

    def infer_types(fields: Column) -> Column:
        field_names = F.array_distinct(F.map_keys(fields))
        return F.transform(
            field_names,
            lambda name: F.struct(
                _strip_space_markers(name).alias("field_name"),
                _json_type(fields[name]).alias("json_type"),
            ),
        )

    return F.get(F.transform(F.array(marked_fields), infer_types), 0)


def json_integer(text: Column) -> Column:
    """Parse a plain JSON integer as a bigint; null for any other input."""
    return F.when(text.rlike(rf"\A{_INTEGER_PATTERN}\z"), text.try_cast("bigint"))


def json_number(text: Column) -> Column:
    """Parse a JSON number as a double; null on invalid input or overflow."""
    number = text.try_cast("double")
    return F.when(
        text.rlike(rf"\A{_NUMBER_PATTERN}\z") & (F.abs(number) < math.inf), number
    )


def _strip_space_markers(name: Column) -> Column:
    return F.replace(F.substr(name, F.lit(2)), F.lit('" '), F.lit('"'))


def _json_type(marked_value: Column) -> Column:
    return (
        F.when(marked_value.isNull(), "null")
        .when(marked_value.startswith(" "), "string")
        .when(marked_value.startswith("{"), "object")
        .when(marked_value.startswith("["), "array")
        .when(marked_value.isin("true", "false"), "boolean")
        .otherwise("number")
    )
