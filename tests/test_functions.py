"""Tests for strict JSON parsing and exact arithmetic. The malformed JSON is synthetic."""

import random
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, concat, lit

from tests.builders import make_df
from tests.helpers import values
from tillhouse.functions import json_values
from tillhouse.functions.fields import read_field
from tillhouse.functions.numbers import rounded_ratio

PARSE_CASES = {
    "int": {
        "12": 12,
        '"12"': 12,
        '" +12 "': 12,
        '"-007"': -7,
        "2147483647": 2147483647,
        "2147483648": None,
        "1.5": None,
        "2.0": None,
        '"2.0"': None,
        "1e2": None,
        "true": None,
        '"\\t12"': None,
        '"12\\n"': None,
        '"١٢"': None,
        '""': None,
        "[12]": None,
        "null": None,
    },
    "bigint": {"9223372036854775807": 2**63 - 1, "9223372036854775808": None},
    "decimal(5,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "1.0049999999999999": Decimal("1.00"),
        "53.980000000000004": Decimal("53.98"),
        '" 12.495 "': Decimal("12.50"),
        "1.5e2": Decimal("150.00"),
        '".5"': Decimal("0.50"),
        "999.994": Decimal("999.99"),
        "999.995": None,
        "1e400": None,
        '"1,5"': None,
        '"NaN"': None,
        "false": None,
    },
    "timestamp": {
        '"2024-06-01T14:30:00.5+02:00"': datetime(2024, 6, 1, 12, 30, 0, 500000, UTC),
        '" 2024-06-01T12:30:00Z "': datetime(2024, 6, 1, 12, 30, tzinfo=UTC),
        '"2024-06-01 12:30:00"': datetime(2024, 6, 1, 12, 30, tzinfo=UTC),
        '"2024-06-01T12:30:00,5Z"': datetime(2024, 6, 1, 12, 30, 0, 500000, UTC),
        '"2024-06-01T12:30-0100"': datetime(2024, 6, 1, 13, 30, tzinfo=UTC),
        '"2024-06-01"': datetime(2024, 6, 1, tzinfo=UTC),
        '"2024-02-30T00:00:00Z"': None,
        '"2024"': None,
        '"yesterday"': None,
        "1717245000": None,
    },
    "string": {
        '" été 🌿 "': " été 🌿 ",
        '""': "",
        "12": "12",
        "true": "true",
        "null": None,
    },
}

# Numeric literals that would lose precision as a float or be reformatted as a decimal.
NUMBER_LITERAL_CASES = {
    "int": {"-0": 0, "1.0": None},
    "decimal(5,2)": {
        "1.0049999999999999e0": Decimal("1.00"),
        "1.00499999999999989341858963598497211933135986328125": Decimal("1.00"),
    },
    "string": {
        text: text
        for text in ("1.10", "2.0", "1E+2", "-0", "0.0000001", "1.25", "9" * 1001)
    },
}

JSON_TYPE_CASES = {
    ' \n{"a": [1]}\t': "object",
    "[]": "array",
    '"{}"': "string",
    "-1.5e3": "number",
    "false": "boolean",
    "null": "null",
    "": None,
    '{"a": 1} trailing': None,
    '{"a": 1}{"a": 2}': None,
    '{"a": 1}, 2': None,
    '{"a": 1}]': None,
    '{"a": 1,}': None,
    "{'a': 1}": None,
    '{"a": NaN}': None,
    '{"a": 01}': None,
    '{"a": "raw\nbreak"}': None,
    '{"a": [1': None,
}


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_read_field_parses_values_strictly(spark, kind):
    literals_df = make_df(spark, [(text,) for text in PARSE_CASES[kind]], text="string")
    record = json_values.parse(concat(lit('{"meta": {"v": '), "text", lit("}}")))
    parsed_df = literals_df.withColumn("value", read_field(record, "meta.v", kind))
    assert dict(values(parsed_df)) == PARSE_CASES[kind]


def test_parse_accepts_only_a_single_valid_json_value(spark):
    texts_df = make_df(spark, [(text,) for text in JSON_TYPE_CASES], text="string")
    types_df = texts_df.withColumn(
        "kind", json_values.json_type(json_values.parse(col("text")))
    )
    assert dict(values(types_df)) == JSON_TYPE_CASES


@pytest.mark.parametrize("kind", PARSE_CASES)
def test_quote_lossy_numbers_preserves_numeric_literals(spark, kind):
    cases = PARSE_CASES[kind] | NUMBER_LITERAL_CASES.get(kind, {})
    literals_df = make_df(spark, [(text,) for text in cases], text="string")
    text = concat(lit(r'{"a": "1.0 \" 2.0 \\", "b": [1, -2.5], "v":'), "text", lit("}"))
    record = json_values.parse(json_values.quote_lossy_numbers(text))
    assert (
        dict(values(literals_df.withColumn("value", read_field(record, "v", kind))))
        == cases
    )


def test_quote_lossy_numbers_keeps_invalid_json_invalid(spark):
    invalid_texts = [
        text for text, json_type in JSON_TYPE_CASES.items() if json_type is None
    ]
    invalid_texts += [
        "{1.0 : 2}",
        "[01.0]",
        "[1.0.0]",
        "[1.e2]",
        "[1.0e]",
        "[-]",
        '["a"1.0]',
        '["1.0]',
    ]
    texts_df = make_df(spark, [(text,) for text in invalid_texts], text="string")
    parsed = json_values.parse(json_values.quote_lossy_numbers(col("text")))
    assert values(texts_df.filter(parsed.isNotNull())) == []


def test_rounded_ratio_rounds_half_away_from_zero_exactly(spark):
    rng = random.Random(1)
    pairs = [(rng.randint(-(10**6), 10**6), rng.randint(-400, 400)) for _ in range(300)]
    pairs += [(1, 8), (-1, 8), (1, -8), (5, 0), (10**15 - 1, 2 * 10**17)]

    def compute_expected_ratio(numerator, denominator):
        if denominator == 0:
            return None
        exact = Fraction(numerator, denominator)
        return (
            Decimal(int(abs(exact) * 100 + Fraction(1, 2)))
            / 100
            * (-1 if exact < 0 else 1)
        )

    df = make_df(spark, pairs, n="bigint", d="bigint")
    ratios = values(df.withColumn("ratio", rounded_ratio(col("n"), col("d"), 2)))
    assert ratios == [(*pair, compute_expected_ratio(*pair)) for pair in sorted(pairs)]
