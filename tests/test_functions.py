"""Column expressions: missing tokens, white space, numbers, dates, rounding and display text."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ordermart.functions.dates import parse_mixed_date
from ordermart.functions.money import dollar_text, round_cents, whole_number_text
from ordermart.functions.text import fill_unknown, normalize_gender, null_if_missing, strip_ws, text_to_double


def one(spark, col, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(col.alias("r")).collect()[0]["r"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-03-15", dt.datetime(2024, 3, 15)),
        ("15/03/2024", dt.datetime(2024, 3, 15)),
        ("03/04/2024", dt.datetime(2024, 4, 3)),
        ("04/25/2024", dt.datetime(2024, 4, 25)),
        ("15-Mar-2024", dt.datetime(2024, 3, 15)),
        ("15.03.2024", dt.datetime(2024, 3, 15)),
        ("20240315", dt.datetime(2024, 3, 15)),
        ("March 15, 2024", dt.datetime(2024, 3, 15)),
        ("May 1, 2024", dt.datetime(2024, 5, 1)),
        ("15 March 2024", dt.datetime(2024, 3, 15)),
        ("1/3/2024", dt.datetime(2024, 3, 1)),
        ("15/03/24", dt.datetime(2024, 3, 15)),
        ("2024/3/15", dt.datetime(2024, 3, 15)),
        ("2024-03-15 10:11:12", dt.datetime(2024, 3, 15, 10, 11, 12)),
        ("2024-01-02T10:11:12.345Z", dt.datetime(2024, 1, 2, 10, 11, 12, 345000)),
        ("  2024-03-15\t", dt.datetime(2024, 3, 15)),
        ("31/02/2024", None),
        ("junk", None),
        ("2024-03-15 24:00", None),
        ("15-March-2024", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_mixed_date(spark, text, expected):
    assert one(spark, parse_mixed_date(F.col("v")), text) == expected


def test_missing_tokens_are_exact(spark):
    assert one(spark, null_if_missing(F.col("v")), "NA") is None
    assert one(spark, null_if_missing(F.col("v")), "") is None
    assert one(spark, null_if_missing(F.col("v")), " NA") == " NA"
    assert one(spark, null_if_missing(F.col("v")), "na") == "na"


@pytest.mark.parametrize(
    "text,expected",
    [("2", 2.0), ("2.0", 2.0), (" 2.5 ", 2.5), ("-2", -2.0), ("1e3", 1000.0), (".5", 0.5), ("abc", None),
     ("1,5", None), ("NaN", None), ("inf", None), (" 3　", 3.0)],
)
def test_text_to_double(spark, text, expected):
    assert one(spark, text_to_double(F.col("v")), text) == expected


def test_plain_number_is_read_as_it_is(spark):
    read = spark.range(1).selectExpr("string(id) v").select(text_to_double(F.col("v")))
    assert re.search(r"CASE WHEN RLIKE\(v#", read._jdf.queryExecution().analyzed().toString())


def test_strip_and_fill(spark):
    assert one(spark, strip_ws(F.col("v")), "  a b\t\n　") == "a b"
    assert one(spark, fill_unknown(F.col("v")), " \t") == "Unknown"
    assert one(spark, fill_unknown(F.col("v")), None) == "Unknown"
    assert one(spark, fill_unknown(F.col("v")), " card ") == "card"


@pytest.mark.parametrize(
    "text,expected",
    [("M", "Male"), (" male ", "Male"), ("FEMALE", "Female"), (" f ", "Female"), ("x", "Other"),
     (None, "Other"), ("Masculino", "Other"), ("U", "Other")],
)
def test_gender(spark, text, expected):
    assert one(spark, normalize_gender(F.col("v")), text) == expected


@pytest.mark.parametrize("value,expected", [(1.015, 1.01), (1.245, 1.25), (2.675, 2.68), (-1.005, -1.0), (0.125, 0.12)])
def test_round_cents_matches_rint(spark, value, expected):
    assert one(spark, round_cents(F.col("v")), value, "v double") == expected


@pytest.mark.parametrize(
    "value,plain,money",
    [(1234567.5, "1,234,568", "$1,234,568"), (-1234.5, "-1,235", "$-1,235"), (0.0, "0", "$0"), (2.5, "3", "$3")],
)
def test_number_format(spark, value, plain, money):
    assert one(spark, whole_number_text(F.col("v")), value, "v double") == plain
    assert one(spark, dollar_text(F.col("v")), value, "v double") == money


def test_dates_do_not_depend_on_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        # 02:30 on 2024-03-10 does not exist in New York (clocks jump from 02:00 to 03:00).
        assert one(spark, parse_mixed_date(F.col("v")), "2024-03-10 02:30") == dt.datetime(2024, 3, 10, 2, 30)
        assert one(spark, parse_mixed_date(F.col("v")), "10/03/2024 02:30:15Z") == dt.datetime(2024, 3, 10, 2, 30, 15)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
