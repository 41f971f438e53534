"""Column helpers: white space, case, money ratios and time zone independence."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from shoplake.functions import clean_lower, clean_upper, ratio_half_away, trim_text
from shoplake.functions.text import WHITE_SPACE_CODE_POINTS
from shoplake.functions.time import seconds_between


def test_trim_strips_every_unicode_white_space_and_nothing_else(spark):
    rows = [(c, chr(c) + "a b" + chr(c)) for c in range(1, 0x3100) if not 0xD800 <= c <= 0xDFFF]
    df = spark.createDataFrame(rows, "cp int, s string")
    stripped = {r.cp for r in df.where(trim_text("s") == "a b").collect()}
    assert stripped == set(WHITE_SPACE_CODE_POINTS)
    assert 0x200B not in stripped and 0xFEFF not in stripped


def test_cleaning_is_idempotent_and_keeps_nulls(spark):
    df = spark.createDataFrame([("  Us\t",), ("   ",), (None,), ("straße",)], "s string")
    got = [tuple(r) for r in df.select(clean_upper("s"), clean_lower("s"),
                                       clean_upper(clean_upper("s"))).collect()]
    assert got[0] == ("US", "us", "US")
    assert got[1] == ("", "", "")
    assert got[2] == (None, None, None)
    assert got[3][0] == "STRASSE"


def test_ratio_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([
        (D("650.00"), 3), (D("-650.00"), 3), (D("0.05"), 2), (D("-0.05"), 2), (D("1.00"), 0),
        (D("10.00"), None)], "num decimal(38,2), den bigint")
    got = [r[0] for r in df.select(ratio_half_away("num", "den")).collect()]
    assert got == [D("216.67"), D("-216.67"), D("0.03"), D("-0.03"), None, None]


def test_seconds_between_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 1), dt.datetime(2026, 3, 8, 4))],
                               "a timestamp_ntz, b timestamp_ntz")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = df.select(seconds_between("b", "a"), F.to_date("a")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[0] == 10800.0 and got[1] == dt.date(2026, 3, 8)


def test_averages_are_exact_at_large_counts(spark):
    rows = [("5000.00", 1_000_001, "0.00"), ("5000.00", 1_000_000, "0.01"), ("-5000.00", 1_000_000, "-0.01"),
            ("-5000.00", 1_000_001, "0.00"), ("99999999999999.99", 3, "33333333333333.33")]
    df = spark.createDataFrame(rows, "num string, den bigint, expected string")
    for row in df.select(ratio_half_away(df.num.cast("decimal(38,2)"), "den").alias("got"), "expected").collect():
        assert row.got == D(row.expected)
