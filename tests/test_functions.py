"""Column functions on hand-made values, including unreadable ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from filingscope.functions import (
    clean_text,
    fixed_width,
    parse_date,
    parse_int,
    profile_url,
    whole_time,
)


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_int_keeps_integer_part_and_rejects_junk(spark):
    values = ["200", "200.0", "399.9", "-5", "+7", "  12", "12  ", "", None, "-", "NaN",
              "2OO", r"\N", "1.2e7", "304.", ".5", "99999999999"]
    got = _one(spark, values, lambda c: parse_int(c, "int"))
    assert got == [200, 200, 399, -5, 7, None, 12, None, None, None, None,
                   None, None, None, None, None, None]
    assert _one(spark, ["99999999999"], lambda c: parse_int(c, "bigint")) == [99999999999]


def test_parse_date_needs_dashes_and_a_real_day(spark):
    values = ["2016-01-05", "2016-1-5", "20160105", "2016/01/05", "2015-02-31", "2015",
              "2016-01-05 ", None]
    got = _one(spark, values, parse_date)
    assert got == [dt.date(2016, 1, 5), dt.date(2016, 1, 5), None, None, None, None,
                   dt.date(2016, 1, 5), None]


def test_whole_time_needs_a_clock_time(spark):
    df = spark.createDataFrame(
        [(dt.date(2016, 1, 1), t) for t in ["00:00:01", "23:59:59", "24:00:01", "noon",
                                            "12:3", "12:30:60", None]],
        "d date, t string")
    got = [r[0] for r in df.select(whole_time("d", "t")).collect()]
    assert got[:2] == [dt.datetime(2016, 1, 1, 0, 0, 1), dt.datetime(2016, 1, 1, 23, 59, 59)]
    assert got[2:] == [None] * 5


def test_clean_text_and_fixed_width(spark):
    assert _one(spark, ["a  ", "  b", "   ", "", None], clean_text) == ["a", "  b", None, None, None]
    name = "Cedar International Consolidated Holdings Corporation"
    assert _one(spark, [name, "Éclair ", None, ""], lambda c: fixed_width(c, 40)) == [
        "Cedar International Consolidated Holding", "Éclair", None, ""]


def test_profile_url(spark):
    template = "https://registry.example.test/company/detail?cik={cik}&view=full"
    got = _one(spark, [20000113], lambda c: profile_url(c, template), "bigint")
    assert got == ["https://registry.example.test/company/detail?cik=20000113&view=full"]
