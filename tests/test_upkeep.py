"""Repaired filings, company versions, condensed days and log gaps, on small made-up rows."""

from __future__ import annotations

import datetime as dt
import glob

from filingscope.operators.dimensions import repair_filing_lines
from filingscope.operators.profiles import company_history
from filingscope.operators.traffic import log_completeness


def test_only_clear_misspellings_are_repaired(spark):
    forms = spark.createDataFrame([("8-K",), ("10-k",), ("10-K",), ("É",), (None,)], "form string")
    lines = [("8-k", "20160105"), (" 8-K ", "2016/1/5"), ("8-K  ", " 2016-01-05"), ("10-k", "20160230"), ("10-K ", "2016-1-5"),
             ("9-K", "5/1/2016"), ("é", "20160105\n"), (None, None), ("", "")]
    filing = spark.createDataFrame([(str(i), 1, date, form, i) for i, (form, date) in enumerate(lines)],
                                   "accession string, cik long, filing_date string, form string, line_no long")
    found = {r["line_no"]: r[2:4] + r[5:] for r in repair_filing_lines(filing, forms).select(
        *filing.columns, "form_repaired", "date_repaired").collect()}
    assert found == {
        0: ("2016-01-05", "8-K", True, True), 1: ("2016-1-5", "8-K", True, True), 2: ("2016-01-05", "8-K", False, True),
        3: ("2016-02-30", "10-k", False, False), 4: ("2016-1-5", "10-K", False, False), 5: ("5/1/2016", "9-K", False, False),
        6: ("20160105\n", "é", False, False), 7: (None, None, False, False), 8: ("", "", False, False)}


def test_versions_start_with_changed_details(spark):
    on = lambda day: dt.datetime(2016, 1, day)
    company = spark.createDataFrame([(1, "A Inc", None, " ", "DE"), (2, None, None, None, None)],
                                    "cik long, name string, address string, phone string, state_inc string")
    pages = [(1, on(1), "A  Inc", None, None, ""), (1, on(2), "A INC", "Road 1", None, "DE"), (1, on(2), "A INC", "Road 1", None, "DE"),
             (1, on(3), " A INC", " ", "555", None), (1, on(4), "A Inc", None, None, None), (3, on(1), None, " ", None, None),
             (3, on(2), "C", None, None, None), (4, on(1), None, None, None, None)]
    profiles = spark.createDataFrame(pages, "cik long, fetched_at timestamp_ntz, name string, address string, phone string, "
                                            "state_inc string")
    assert [tuple(r) for r in company_history(company, profiles).orderBy("cik", "version").collect()] == [
        (1, 1, "A Inc", None, " ", "DE", None, on(2)), (1, 2, "A INC", "Road 1", " ", "DE", on(2), on(3)),
        (1, 3, "A INC", "Road 1", "555", "DE", on(3), on(4)), (1, 4, "A Inc", "Road 1", "555", "DE", on(4), None),
        (2, 1, None, None, None, None, None, None), (3, 1, "C", None, None, None, on(2), None)]


def test_longest_silence_of_each_day(spark):
    day = lambda n: dt.date(2016, 1, n)
    rows = [("log20160101_w001.csv", day(1), "06:00:00"), ("log20160101_w001.csv", day(1), "06:00:00"),
            ("log20160101_w001.csv", day(1), "12:00:00"), ("log20160101_w001.csv", day(1), "18:00:00"),
            ("log20160101_w001.csv", day(2), "25:00:00"), ("log20160103_w002.csv", day(1), "23:00:00"),
            ("log20160103_w002.csv", None, "10:00:00"), ("notes.txt", day(1), "10:00:00")]
    logs = spark.createDataFrame(rows, "file_name string, access_date date, access_time string")
    at = lambda n, hour: dt.datetime(2016, 1, n, hour)
    assert sorted(map(tuple, log_completeness(logs, "2016-01-01", "2016-01-03").collect())) == [
        ("w001", day(1), True, 4, at(1, 0), 21600), ("w001", day(2), False, 1, at(2, 0), 86400),
        ("w001", day(3), False, 0, at(3, 0), 86400), ("w002", day(1), False, 1, at(1, 0), 82800),
        ("w002", day(2), False, 0, at(2, 0), 86400), ("w002", day(3), True, 0, at(3, 0), 86400)]
