"""Tests for column functions on hand-picked values."""

import hashlib
import json
import random
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyhouse.functions import json_text, keys, money, numbers, text, times


def evaluate_cases(spark, function, cases, dtype="string"):
    """Apply a column function to each input in ``cases`` and return the results keyed by input."""
    df = spark.createDataFrame([(value,) for value in cases], f"value {dtype}")
    return dict(df.select("value", function(F.col("value"))).collect())


def md5(value):
    return hashlib.md5(value.encode()).hexdigest()


def test_parse_integer(spark):
    cases = {"9999999999": 9999999999, "0012345678": 12345678, " 12 ": 12, "+7": 7}
    cases |= {"12.5": 13, "-12.5": -13, "12.49": 12, "0" * 50 + "1": 1}
    cases |= {"-9223372036854775808": -(2**63), "9223372036854775807.5": None}
    cases |= dict.fromkeys(["x", "", "1e3", "12.", ".5", "\t1", "1\n", None])
    assert evaluate_cases(spark, numbers.parse_integer, cases) == cases


def test_parse_integer_matches_python_decimal_on_random_strings(spark):
    def parse_with_decimal(value):
        if not re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", value):
            return None
        number = int(Decimal(value).to_integral_value(ROUND_HALF_UP))
        return number if -(2**63) <= number < 2**63 else None

    rng = random.Random(0)
    fragments = [
        "0",
        "4",
        "5",
        "9",
        ".",
        "-",
        "+",
        " ",
        "0" * 40,
        "9" * 40,
        "922337203685477580",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 5))) for _ in range(5000)]
    cases = {value: parse_with_decimal(value) for value in texts}
    assert evaluate_cases(spark, numbers.parse_integer, cases) == cases


def test_parse_float(spark):
    cases = {"-134.33439": -134.33439, " 1e3 ": 1000.0, ".5": 0.5}
    cases |= dict.fromkeys(["NaN", "Infinity", "12,50", "1d", "", None])
    assert evaluate_cases(spark, numbers.parse_float, cases) == cases


def test_as_integer_rounds_to_nearest(spark):
    df = spark.createDataFrame([(12.5,), (-12.5,), (1e30,)], "n double")
    assert df.select(numbers.as_integer(df, "n")).collect() == [(13,), (-13,), (None,)]


@pytest.mark.parametrize("convert", [numbers.as_integer, numbers.as_float])
def test_strict_conversion_raises_without_leaking_invalid_value(spark, convert):
    valid_df = spark.createDataFrame([("1",), (None,)], "code string")
    assert [
        row.code for row in valid_df.select(convert(valid_df, "code", True)).collect()
    ] == [1, None]
    invalid_df = spark.createDataFrame([("12-34",)], "code string")
    with pytest.raises(PySparkException, match="Column code") as exc_info:
        invalid_df.select(convert(invalid_df, "code", True)).collect()
    assert "12-34" not in str(exc_info.value)


def test_converts_to_and_from_epoch_seconds(spark):
    cases = {
        1710598506: datetime(2024, 3, 16, 14, 15, 6),
        1710037800: datetime(2024, 3, 10, 2, 30),
        -62135596800: datetime(1, 1, 1),
        253402300799: datetime(9999, 12, 31, 23, 59, 59),
    }
    assert evaluate_cases(spark, times.to_epoch, cases.values(), "timestamp_ntz") == {
        timestamp: seconds for seconds, timestamp in cases.items()
    }
    cases |= dict.fromkeys([-62135596801, 253402300800, 2**63 - 1, None])
    assert evaluate_cases(spark, times.from_epoch, cases, "bigint") == cases


def test_timestamp_and_date_parsing_is_strict(spark):
    timestamps = {"2024-02-29 02:30:00": datetime(2024, 2, 29, 2, 30)}
    timestamps |= dict.fromkeys(
        ["2023-02-29 00:00:00", "2024-01-01 23:59:60", "2024-1-1 00:00:00", ""]
    )
    assert evaluate_cases(spark, times.parse_stamp, timestamps) == timestamps
    dates = {"2024-02-29": date(2024, 2, 29)}
    dates |= dict.fromkeys(["2024-02", "2024-02-29 ", "0000-01-01"])
    assert evaluate_cases(spark, times.parse_date, dates) == dates


def test_formats_timestamps_with_milliseconds(spark):
    cases = {
        datetime(2024, 3, 10, 2, 30): "2024-03-10 02:30:00.000",
        datetime(33, 1, 2, 3, 4, 5, 500000): "0033-01-02 03:04:05.500",
        datetime(2024, 1, 1, 0, 0, 0, 123999): "2024-01-01 00:00:00.123",
    }
    assert (
        evaluate_cases(spark, times.format_stamp_millis, cases, "timestamp_ntz")
        == cases
    )


def test_load_periods_start_at_even_hours(spark):
    cases = {
        datetime(2024, 3, 10, 3, 59, 59, 999999): datetime(2024, 3, 10, 2),
        datetime(2024, 3, 10, 4): datetime(2024, 3, 10, 4),
        datetime(1969, 12, 31, 23, 59, 59, 500000): datetime(1969, 12, 31, 22),
    }
    assert evaluate_cases(spark, times.period_start, cases, "timestamp_ntz") == cases


def test_surrogate_keys_distinguish_nulls_from_empty_strings(spark):
    df = spark.createDataFrame(
        [("a", None), (None, "a"), ("a", "")], "x string, y string"
    )
    expected = [
        md5(f"a-{keys.NULL_PLACEHOLDER}"),
        md5(f"{keys.NULL_PLACEHOLDER}-a"),
        md5("a-"),
    ]
    assert [
        row[0] for row in df.select(keys.surrogate_key(df, "x", "y")).collect()
    ] == expected


def test_surrogate_keys_format_floats_with_six_decimals(spark):
    cases = {
        0.0005: "0.000500",
        -71.25: "-71.250000",
        -1e-7: "0.000000",
        -5e-7: "-0.000001",
    }
    cases[1e40] = "1" + "0" * 40 + ".000000"
    df = spark.createDataFrame([(value,) for value in cases], "x double")
    result = dict(df.select("x", keys.surrogate_key(df, "x")).collect())
    assert result == {value: md5(formatted) for value, formatted in cases.items()}


def test_money_totals_are_exact_under_any_partitioning(spark):
    for partitions in (1, 3, 7):
        amounts = (
            spark.range(200_000, numPartitions=partitions)
            .select(F.col("id") / 100)
            .toDF("x")
        )
        total = amounts.agg(F.sum(money.cents(F.col("x")))).first()[0]
        assert total == sum(range(200_000))


def test_half_cents_round_away_from_zero(spark):
    cases = {
        1.005: 1.01,
        -1.005: -1.01,
        0.125: 0.13,
        2.674: 2.67,
        1e300: 1e300,
        None: None,
    }
    assert (
        evaluate_cases(spark, lambda x: money.to_money(money.cents(x)), cases, "double")
        == cases
    )


def test_extracts_email_domain(spark):
    cases = {"a@b@ Post.Example ": "post.example", "a@": "", "nobody": None, None: None}
    assert evaluate_cases(spark, text.email_domain, cases) == cases


def test_json_object_accepts_only_a_single_valid_object(spark):
    nested = ' {"a": 1, "b": {"c": [true]}, "d": null} '
    cases = {nested: {"a": "1", "b": '{"c":[true]}', "d": None}}
    # These lines are intentionally malformed.
    malformed = [
        '{"a":1}x',
        '{"a":1}]',
        '{"a":1},{"end":"1"}]',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
    ]
    cases |= {"{}": {}} | dict.fromkeys([*malformed, '[{"a":1}]', "null", "", None])
    assert evaluate_cases(spark, json_text.json_object, cases) == cases


def test_json_parsing_matches_python_on_fuzzed_input(spark):
    rng = random.Random(0)

    def mutate(line):
        # The input line and its mutations are synthetic test data.
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(line) + 1)
            inserted = rng.choice(["", *'{}[]",:\\ \t0.-eu/'])
            line = line[:pos] + inserted + line[pos + rng.randrange(3) :]
        return line

    def infer_field_types(line):
        types = {
            str: "string",
            bool: "boolean",
            dict: "object",
            list: "array",
            type(None): "null",
        }
        try:
            return [
                (name, types.get(type(v), "number"))
                for name, v in json.loads(line).items()
            ]
        except (ValueError, AttributeError):
            return None

    lines = {
        mutate(r'{"id":-1.5e3,"t":"a\"b\\","o":{"k":[true]},"n":null}')
        for _ in range(8000)
    }
    expected = {line: infer_field_types(line) for line in lines}
    assert evaluate_cases(spark, json_text.json_field_types, lines) == expected
    is_object = evaluate_cases(
        spark, lambda line: json_text.json_object(line).isNotNull(), lines
    )
    assert is_object == {line: fields is not None for line, fields in expected.items()}


def test_json_field_types_treats_quoted_values_as_strings(spark):
    line = r'{"n":1,"s":"1","t":"true","b":true,"o":{},"q":"{}","a":[],"z":null,"x\" y":"","n":"2"}'
    fields = evaluate_cases(spark, json_text.json_field_types, [line])[line]
    assert [tuple(field) for field in fields] == [
        ("n", "number"),
        ("s", "string"),
        ("t", "string"),
        ("b", "boolean"),
        ("o", "object"),
        ("q", "string"),
        ("a", "array"),
        ("z", "null"),
        ('x" y', "string"),
    ]
