"""Test strict type conversions against a Python reference, using edge cases and random strings."""

from __future__ import annotations

import random
import string
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import col, lit

from orderloom.functions import conversions
from tests.support import settings

WHITESPACE = " \t\n\v\f\r"

EDGE_CASES = [
    *(
        "",
        " ",
        "+",
        "-",
        ".",
        "e",
        "007",
        "+7",
        "-0",
        " 12 ",
        "\v1\f",
        "1.0",
        "1 2",
        "1_0",
        "0x1",
    ),
    *(
        "\x001",
        "1\x1f",
        "1\x7f",
        "\xa01",
        "1\x85",
        "２",
        "1٢1",
        "1d",
        "1f",
        "1L",
        "1\n2",
    ),
    *("2147483647", "2147483648", "-2147483648", "-2147483649", "0" * 60 + "1"),
    *("9223372036854775807", "9223372036854775808", "-9223372036854775808"),
    *(
        ".5",
        "5.",
        "+.5e+1",
        "1.25E2",
        "1e",
        "e1",
        "1e1.0",
        "1..2",
        "NaN",
        "Infinity",
        "1,5",
    ),
    *("9.99994", "9.99995", "-0.00005", "0.00004", "0." + "0" * 70 + "1", "9" * 70),
    *("0e99", "-0.0e999999", "1e-999999", "1e99", "1e999999", "1e0000001"),
    *("t", "TR", "tRu", " yes\n", "on", "o", "of", "OFF", "falſe", "truee", "2", "01"),
    *(
        "2024-02-29",
        "2023-02-29",
        "1900-02-29",
        "1582-10-10",
        "0001-01-01",
        "0000-01-01",
    ),
    *(
        "9999-12-31",
        "2023-07",
        "2023",
        "2023-7-1",
        "+2023-07-01",
        "2023-07-01T",
        "\t2023-07-01 ",
    ),
]


def is_digits(text: str) -> bool:
    return bool(text) and set(text) <= set(string.digits)


def strip_sign(text: str) -> str:
    return text[1:] if text[:1] in ("+", "-") else text


def reference_convert(text: str, data_type: str):
    text = text.strip(WHITESPACE)
    if data_type in ("int", "bigint"):
        limit = 2**31 if data_type == "int" else 2**63
        return (
            int(text)
            if is_digits(strip_sign(text)) and -limit <= int(text) < limit
            else None
        )
    if data_type == "boolean":
        token = text.lower()
        if (
            token in ("on", "1")
            or token
            and ("true".startswith(token) or "yes".startswith(token))
        ):
            return True
        is_false = (
            token in ("of", "off", "0", "n", "no")
            or token
            and "false".startswith(token)
        )
        return False if is_false else None
    if data_type == "date":
        parts = text.split("-")
        if [len(part) for part in parts] != [4, 2, 2] or not all(map(is_digits, parts)):
            return None
        try:
            return date(*map(int, parts))
        except ValueError:
            return None
    precision, scale = map(
        int, data_type.removeprefix("decimal(").removesuffix(")").split(",")
    )
    mantissa, separator, exponent = strip_sign(text).lower().partition("e")
    if (
        not is_digits(mantissa.replace(".", "", 1))
        or separator
        and not is_digits(strip_sign(exponent))
    ):
        return None
    limit = Decimal(10) ** (precision - scale)
    with localcontext(prec=200):
        if Decimal(text).copy_abs() >= limit:
            return None
        value = Decimal(text).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
        return value if abs(value) < limit else None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conversions_match_python_reference(spark, ansi):
    rng = random.Random(3)
    alphabet = "0011223599" * 2 + "+-..eE \t\x01٢ty"
    random_strings = [
        "".join(rng.choices(alphabet, k=rng.randrange(1, 9))) for _ in range(4000)
    ]
    date_strings = [
        f"{rng.randrange(2100):04}-{rng.randrange(14):02}-{n % 33:02}"
        for n in range(600)
    ]
    data_types = [
        "int",
        "bigint",
        "decimal(5,4)",
        "decimal(10,4)",
        "decimal(38,18)",
        "boolean",
        "date",
    ]
    input_df = spark.createDataFrame(
        [(text,) for text in EDGE_CASES + random_strings + date_strings], "text string"
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        converted_df = input_df.select(
            "text", *(conversions.convert(col("text"), t) for t in data_types)
        )
        for text, *values in converted_df.collect():
            assert values == [
                reference_convert(text, data_type) for data_type in data_types
            ], repr(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("1e2147483647", None),
        ("1e-2147483647", 0),
        ("1e-" + "9" * 30, 0),
        ("0e" + "9" * 30, 0),
    ],
)
def test_extreme_exponents_do_not_fail_or_hang(spark, text, expected):
    decimal_col = conversions.to_decimal(lit(text), "decimal(10,4)")
    assert spark.range(1).select(decimal_col).first()[0] == expected


def test_fit_truncates_only_trailing_spaces(spark):
    cases = {
        "": "",
        " ab": " ab",
        "ab   ": "ab ",
        "abcd": None,
        "abc\t": None,
        " abc": None,
    }
    cases["\U0001f6b2" * 3] = "\U0001f6b2" * 3
    actual = (
        spark.range(1)
        .select(*(conversions.fit(lit(text), 3) for text in cases))
        .first()
    )
    assert list(actual) == list(cases.values())


def test_repair_day_only_changes_seven_character_dates(spark):
    cases = {
        " 2023-07 ": "2023-07-01",
        "2023-07\t": "2023-07\t",
        "2023-07-09": "2023-07-09",
    }
    repaired = (
        spark.range(1).select(*(conversions.repair_day(lit(t)) for t in cases)).first()
    )
    assert list(repaired) == list(cases.values())


def test_convert_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="double"):
        conversions.convert(col("text"), "double")
