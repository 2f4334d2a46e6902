"""Which days the continuous base_table publishes, and what it reads to know them.
All log lines here are made up for the test."""

from __future__ import annotations

import datetime as dt

from filingscope.schemas import STAGED_LOG_SCHEMA
from filingscope.streaming.base_table import _dates, _days_of_files, _maybe_unpublished
from filingscope.streaming.staging import merge_batch, read_staged


def _day(number: int) -> dt.date:
    return dt.date(2016, 1, number)


def _staged(spark, table_dir, work_dir):
    """Staged files of 1 to 9 January; that of the 5th also holds an undated line and one of 1999."""
    dated = [(d, f"2016-01-0{d}") for d in range(1, 10)] + [(5, ""), (5, "1999-12-31"), (5, "2016-01-04")]
    lines = [(i, f"log2016010{d}_w000.csv", dt.datetime(2016, 1, d + 1), "1.1.1.x", date, "00:00:01", "0", "100",
              "0000000100-15-000001", ".txt", "200", "5", "0", "0", "0", "0", "0", "") for i, (d, date) in enumerate(dated)]
    merge_batch(spark.createDataFrame(lines, STAGED_LOG_SCHEMA), 0, table_dir, work_dir)
    return read_staged(spark, table_dir)


def test_unpublished_days_are_found_around_published_ones(spark, tmp_path):
    staged = _staged(spark, str(tmp_path / "staged"), str(tmp_path / "work"))
    dates = {_day(d) for d in range(1, 10)} | {dt.date(1999, 12, 31)}
    assert _dates(staged) == dates
    for published in (set(), {_day(1), _day(2), _day(3)}, {_day(2), _day(4), _day(5), _day(6)}, dates):
        for through in (None, _day(7), dt.date(1999, 1, 1)):
            found = _dates(_maybe_unpublished(staged, published, through)) - published
            assert found == {d for d in dates - published if through is None or d <= through}


def test_files_of_published_days_are_skipped_by_the_scan(spark, tmp_path):
    staged = _staged(spark, str(tmp_path / "staged"), str(tmp_path / "work"))
    rows = _maybe_unpublished(staged, {_day(1), _day(3), _day(4), _day(5)}, None).select("access_date")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    # The days before and after the longest run, from the 3rd to the 5th.
    assert "PushedFilters: [Or(LessThan(access_date,2016-01-03),GreaterThan(access_date,2016-01-05))]" in plan


def test_published_days_touched_by_files(spark, tmp_path):
    table = str(tmp_path / "staged")
    assert _days_of_files(spark, table, ["log20160105_w000.csv"], {_day(5)}) == set()  # nothing staged yet
    _staged(spark, table, str(tmp_path / "work"))
    files = ["log20160105_w000.csv", "log20160106_w000.csv", None]
    assert _days_of_files(spark, table, files, {_day(d) for d in (3, 4, 5)}) == {_day(4), _day(5)}
    assert _days_of_files(spark, table, files, set()) == set()
