"""Column functions on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from paylens.functions import categorize, normalize_text, parse_account, parse_decimal, parse_time
from paylens.functions.messages import tuple_text


def _one(spark, values, fn, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_normalize_text_trims_controls_and_upper_cases(spark):
    got = _one(spark, [" ana ", "\tAna\t", "ana", "\x00\x1fé  x\r\n", "   ", "", None, "vell, marta"], normalize_text)
    assert got == ["ANA", "ANA", "ANA", "É  X", None, None, None, "VELL, MARTA"]


def test_normalize_text_is_idempotent(spark):
    df = spark.createDataFrame([(" \tQuintana-Vell ",), ("ß",)], "v string")
    once = df.select(normalize_text("v").alias("v"))
    twice = once.select(normalize_text("v").alias("v"))
    assert once.collect() == twice.collect()


def test_categorize_whole_string_rules(spark):
    values = [
        "CAR INSURACE", "HOME INSURANCE", "LIFE INSURANCE", "CINEMA", "RESTAURANT", "SHOPPING MALL",
        "SPORTS", "LEASING", "RENT", "CAR INSURANCE", "RENT, KIOSK", "GROCERIES", None,
    ]
    expected = ["SEGUROS"] * 3 + ["OCIO"] * 4 + ["ARRENDAMIENTO"] * 2 + ["NNN"] * 4
    assert _one(spark, values, categorize) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1/2/09 6:17", dt.datetime(2009, 1, 2, 6, 17)),
        ("01/02/09 06:17", dt.datetime(2009, 1, 2, 6, 17)),
        ("1/2/2009 6:17", dt.datetime(2009, 1, 2, 6, 17)),
        ("1/2/09 6:17:45", dt.datetime(2009, 1, 2, 6, 17)),
        (" 12/31/08 23:59 ", dt.datetime(2008, 12, 31, 23, 59)),
        ("1/2/98 6:17", dt.datetime(1998, 1, 2, 6, 17)),
        ("1/2/49 6:17", dt.datetime(2049, 1, 2, 6, 17)),
        ("1/2/50 6:17", dt.datetime(1950, 1, 2, 6, 17)),
        ("13/32/09 25:61", None),
        ("2/30/09 1:00", None),
        ("0/0/09 0:00", None),
        ("1/2/09 24:00", None),
        ("1/2/09 23:60", None),
        ("1/2/09 6:17:60", None),
        ("1/15/09", None),
        ("2009-01-05T10:00", None),
        ("n/a", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_time(spark, text, expected):
    assert _one(spark, [text], parse_time) == [expected]


def test_parse_decimal_rejects_non_numbers(spark):
    values = ["274.92", " 500 ", "-12.5", "+3.5e2", "NaN", "abc", "13,000", "1e999", "12.5.1", "EUR 40", "", None, "Infinity"]
    assert _one(spark, values, parse_decimal) == [274.92, 500.0, -12.5, 350.0] + [None] * 9


def test_parse_account(spark):
    values = ["4100000000892", " 1001", "-7", "4.1e12", "ACC-9", "12.0", "99999999999999999999", "", None]
    assert _one(spark, values, parse_account) == [4100000000892, 1001, -7] + [None] * 6


def _java_double(x: float) -> str:
    """Java's Double.toString layout built from Python's shortest round-trip digits."""
    from decimal import Decimal

    r = repr(x)
    if 1e-3 <= abs(x) < 1e7:
        return r if "." in r else r + ".0"
    sign, digits, exponent = Decimal(r).as_tuple()
    text = "".join(map(str, digits)).rstrip("0") or "0"
    power = exponent + len(digits) - 1
    return ("-" if sign else "") + text[0] + "." + (text[1:] or "0") + "E" + str(power)


def test_tuple_text_doubles_are_shortest_round_trip(spark):
    values = [4350.5, 80.0, 1000.01, -199.9, 12500000.0, 0.0001, 0.001, 9999999.99, 1234567.89, 0.5]
    got = _one(spark, values, tuple_text, "v double")
    assert got == [_java_double(v) for v in values]
    assert _one(spark, [None], tuple_text, "v double") == ["null"]
