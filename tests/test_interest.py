"""Interest reports on small made-up requests with ties, nulls and exact limits."""

from __future__ import annotations

import datetime as dt

from filingscope.operators import interest, profiles, reports
from filingscope.schemas import BASE_TABLE_SCHEMA

DAY = dt.date(2016, 1, 5)


def _request(ip, minute, cik, accession, form="8-K", day=DAY, filed=DAY, extention=".txt"):
    time = None if minute is None else dt.datetime.combine(day or DAY, dt.time()) + dt.timedelta(minutes=minute)
    return (ip, day, time, cik, accession, extention, filed, form, f"name {cik}")


def _table(spark, *rows):
    return spark.createDataFrame(list(rows), BASE_TABLE_SCHEMA)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_steps_end_after_thirty_minutes_and_ties_go_by_filing(spark):
    rows = _table(spark,
                  _request("a", 0, 1, "x"), _request("a", 30, 1, "y", None),       # exactly 30 minutes: a step
                  _request("a", 61, 2, "x"),                                       # 31 minutes: none
                  _request("a", 61, 2, "x"),                                       # the same filing again: none
                  _request("a", None, 3, "x"),                                     # without a time
                  _request("b", 5, 2, "z", "4"), _request("b", 5, 1, "z", "10-K"))  # at once: 10-K comes first
    assert _rows(interest.form_transitions(rows)) == [("10-K", "4", 1, 1, 1.0), ("8-K", None, 1, 1, 1.0)]


def test_reach_counts_seven_days_of_the_log(spark):
    filings = spark.createDataFrame(
        [(1, "x", dt.date(2015, 12, 26), None, "n"), (2, "x", dt.date(2016, 1, 14), "4", "n"), (3, "x", None, "4", "n"),
         (4, "x", dt.date(2015, 12, 25), "4", "n"), (5, "x", DAY, "4", "n")],
        "cik long, accession string, filing_date date, form string, name string")
    on = lambda day: {"day": DAY + dt.timedelta(days=day), "filed": DAY}
    rows = _table(spark, _request("a", 0, 5, "x", **on(0)), _request("a", 0, 5, "x", **on(6)), _request("b", 0, 5, "x", **on(6)),
                  _request("c", 0, 5, "x", **on(7)), _request("d", 0, 5, "x", **on(-1)), _request("e", 0, 5, "x", day=None))
    found = interest.filing_reach(filings, rows, "2016-01-01", "2016-01-14")
    assert [(r["cik"], r["days_seen"], r["clients"]) for r in found.orderBy("cik").collect()] == [(1, 1, 0), (2, 1, 0), (5, 7, 2)]


def test_gaps_between_visits(spark):
    visits = [("a", 1), ("a", 1), ("a", 2), ("a", 5), ("b", 3), ("c", 1), ("c", 2), ("c", 4), ("c", 14), ("c", None)]
    rows = spark.createDataFrame([(ip, day and dt.date(2016, 1, day)) for ip, day in visits], "ip_address string, access_date date")
    assert _rows(interest.client_return_gaps(rows)) == [
        ("a", 3, 1, 2.0, 2.0, 3), ("b", 1, None, None, None, None), ("c", 4, 1, 2.0, 13 / 3, 10)]


def test_equal_rises_and_falls_tie_by_company(spark):
    before = DAY - dt.timedelta(days=7)
    rows = _table(spark, _request("a", 0, 9, "x", day=before), _request("a", 0, 3, "x", day=before),
                  *[_request("a", 0, 5, "x", day=DAY)] * 2, _request("a", 0, 4, "x", day=before - dt.timedelta(days=1)))
    found = interest.company_movers(rows, str(DAY), str(DAY)).orderBy("rank").collect()
    assert [(r["cik"], r["requests"], r["rank"]) for r in found] == [(5, 2, 1), (3, 0, 2), (9, 0, 3)]


def test_fetched_keys_are_not_fetched_again(spark):
    keys = spark.createDataFrame([("1",), ("1.0",), (" 2",), ("3",), ("x",), (None,), ("4\n",)], "cik string")
    at = lambda day: dt.datetime(2016, 1, day)
    pages = spark.createDataFrame(
        [(1, 500, None, at(1)), (1, 404, "gone", at(2)), (2, 200, "page", at(1)), (2, 500, None, at(2)), (9, 500, None, at(1)),
         (3, 200, None, at(1))], "cik long, status int, html string, fetched_at timestamp_ntz")
    found = profiles.profiles_to_fetch(keys, pages, "u{cik}")
    assert _rows(found) == [(1, "u1", 2, 404), (3, "u3", 1, 200)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_cube_counts_people_once_per_total_without_copying_requests(spark):
    rows = _table(spark, _request("a", 0, 1, "x"), _request("a", 1, 1, "y", None), _request("a", 0, 2, "x", None, None),
                  _request("b", 0, 1, "x"))
    company = spark.createDataFrame([(1, 7), (2, None)], "cik long, sic long")
    cube = interest.interest_cube(rows, company)
    found = {tuple(row)[:6]: tuple(row)[6:] for row in cube.collect()}
    assert found[False, False, False, None, None, None] == (4, 2, 2, 3)
    assert found[True, False, False, DAY, None, None] == (3, 2, 1, 2)
    assert found[False, True, False, None, None, None] == (1, 1, 1, 1)
    assert found[False, False, True, None, None, None] == (2, 1, 2, 2)
    assert found[True, True, True, DAY, 7, "8-K"] == (2, 2, 1, 1)
    assert len(found) == 1 + 2 + 2 + 2 + 2 + 3 + 3 + 3
    assert "Expand" not in _plan(cube)


def test_day_before_and_first_visit_need_no_second_reading(spark):
    days = [DAY + dt.timedelta(days=i) for i in (0, 1, 3)]
    rows = _table(spark, *[_request("a", 0, 1, "x", day=day) for day in days], _request("b", 0, 2, "x", day=days[1]))
    ranks, visits = reports.company_daily_rank(rows), reports.new_vs_returning_clients(rows)
    assert _rows(ranks.select("access_date", "cik", "rank", "prev_rank")) == [
        (days[0], 1, 1, None), (days[1], 1, 1, 1), (days[1], 2, 2, None), (days[2], 1, 1, None)]
    assert _rows(visits) == [(days[0], 1, 0), (days[1], 1, 1), (days[2], 0, 1)]
    assert "Join" not in _plan(ranks) + _plan(visits)
