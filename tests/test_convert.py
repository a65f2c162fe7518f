from __future__ import annotations

import datetime
import itertools
import math
import re
import struct
from collections.abc import Iterable
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from keyload.functions import convert
from keyload.workspace import create_small_df

NON_NUMERIC_TEXTS = [
    "",
    " ",
    "1_000",
    "\N{ARABIC-INDIC DIGIT SEVEN}",
    "\N{MINUS SIGN}1",
    "\N{NO-BREAK SPACE}1",
    '"1"',
    "+",
]

CASES = {
    convert.to_int: {
        **dict.fromkeys(["7", "+7", "0" * 40 + "7"], 7),
        "-2147483648": -(2**31),
        **dict.fromkeys(
            [
                *NON_NUMERIC_TEXTS,
                " 7",
                "7\t",
                "7\x7f",
                "7\x85",
                "7.0",
                "7.",
                "1e3",
                "2147483648",
                "NaN",
            ]
        ),
    },
    convert.to_bigint: {
        "2147483648": 2**31,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
    },
    convert.to_double: {
        **dict.fromkeys(
            ["7", "+7.", " 7\t", "\x007", ".7E1", "7d", "7F", "0x1.Cp2", "0X7P0f"], 7.0
        ),
        **{
            "-0.0": -0.0,
            "1e999": math.inf,
            "-Infinity": -math.inf,
            " NaN ": math.nan,
            "-NaN": math.nan,
        },
        **{"4.9e-324": 5e-324, "9007199254740993": 2.0**53},
        **dict.fromkeys(
            [
                *NON_NUMERIC_TEXTS,
                "nan",
                "NAN",
                "inf",
                "+Inf",
                "infinity",
                "NaNd",
                "1D3",
                "0x1",
                "1e",
                ".",
            ]
        ),
    },
    convert.to_float: {
        "16777217": 16777216.0,
        "1.00000017881393432617187499": 1 + 2.0**-23,
        **{"1e40": math.inf, "1e-50": 0.0, "1.4e-45": 2.0**-149, "inf": None},
    },
    convert.to_text: {
        text: text for text in ["", " a ", '"a"', "null", "e\N{COMBINING ACUTE ACCENT}"]
    },
    convert.to_boolean: {
        "true": True,
        "FaLsE": False,
        **dict.fromkeys(["t", "1", "yes", " true", ""]),
    },
    convert.to_text_list: {
        "[]": [],
        "[,]": ["", ""],
        "[a, a]": ["a", " a"],
        "[[]]": ["[]"],
        "[": None,
        "a": None,
    },
    convert.to_timestamp: {
        "2024-02-29 23:59:59": datetime.datetime(2024, 2, 29, 23, 59, 59),
        **dict.fromkeys(
            [
                "2025-02-29 10:00:00",
                "2025-02-17 24:00:00",
                "2025-02-17T10:44:02",
                "2025-02-17",
            ]
        ),
    },
    convert.make_decimal_conversion(4, 2): {
        "-12.5": Decimal("-12.50"),
        **dict.fromkeys(["123", "1.234", ".5", "1e1"]),
    },
}


def convert_texts(
    spark: SparkSession, conversion: convert.Conversion, texts: Iterable[str]
) -> dict[str, str]:
    """Map each text to the ``repr`` of its converted value, so that NaN equals NaN and 0.0 differs from -0.0."""
    df = create_small_df(spark, [(text,) for text in texts], "text string").repartition(
        2
    )
    return {
        text: repr(value)
        for text, value in df.select("text", conversion(col("text"))).collect()
    }


@pytest.mark.parametrize("conversion", CASES)
def test_converts_known_inputs(spark, conversion):
    cases = CASES[conversion]
    assert convert_texts(spark, conversion, cases) == {
        text: repr(value) for text, value in cases.items()
    }


def test_all_short_strings_match_reference_parsers(spark):
    def parse_int(text: str) -> int | None:
        return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None

    def parse_double(text: str) -> float | None:
        if match := re.fullmatch(
            r"([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)d?", text.strip()
        ):
            return float(match[1])
        match = re.fullmatch(
            r"([+-]?0x([0-9a-f]+\.?[0-9a-f]*|\.[0-9a-f]+)p[+-]?[0-9]+)d?", text.strip()
        )
        return match and float.fromhex(match[1])

    texts = [
        "".join(chars)
        for length in range(6)
        for chars in itertools.product("01-.edxp ", repeat=length)
    ]
    assert convert_texts(spark, convert.to_int, texts) == {
        text: repr(parse_int(text)) for text in texts
    }
    assert convert_texts(spark, convert.to_double, texts) == {
        text: repr(parse_double(text)) for text in texts
    }


@given(st.lists(st.binary(min_size=8, max_size=8), min_size=100, max_size=100))
def test_doubles_round_trip_through_decimal_and_hex_strings(spark, bit_patterns):
    numbers = [
        number
        for bits in bit_patterns
        for number in struct.unpack("d", bits)
        if math.isfinite(number)
    ]
    expected = {
        text: repr(number)
        for number in numbers
        for text in (repr(number), number.hex(), f"{number:.30E}")
    }
    assert convert_texts(spark, convert.to_double, expected) == expected
