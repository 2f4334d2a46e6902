"""Jobs that publish tables or exports leave them in the folder they are given."""

from __future__ import annotations

from pyspark.sql import functions as F

from filingscope.operators.graphs import co_requested_pairs
from filingscope.operators.traffic import traffic_filter_summary
from filingscope.plans import archives, exports, logs, requests


def test_base_table_is_stored_and_exported(spark, small_dir, scratch):
    rows = requests.build_base_table_job(spark, small_dir, scratch).count()
    assert rows > 0
    assert spark.read.parquet(f"{scratch}/base_table").count() == rows
    assert spark.read.text(f"{scratch}/export/base_table").count() >= rows
    assert spark.read.text(f"{scratch}/export/filing_complete").count() > 0


def test_log_is_stored_by_day_and_a_rerun_replaces_it(spark, small_dir, scratch):
    for job in (logs.stage_request_log_job, logs.clean_logs_job):
        path = f"{scratch}/{job.__name__}"
        counts = [job(spark, small_dir, path).count() for _ in range(2)]
        assert counts[0] == counts[1] == spark.read.parquet(path).count() > 0
        assert spark.read.parquet(f"{path}/access_date=2016-01-05").count() > 0


def test_archives_are_not_appended_twice(spark, small_dir, scratch):
    counts = [archives.ingest_log_archives_job(spark, small_dir, f"{scratch}/log", f"{scratch}/bad").count()
              for _ in range(2)]
    assert counts[0] == counts[1] > 0
    assert spark.read.parquet(f"{scratch}/bad").count() == archives.unreadable_archives_job(spark, small_dir).count()


def test_summaries_join_no_lines(spark, small_dir):
    """Volume and pairs come from aggregates, so no line is joined to its client-day."""
    lines = spark.createDataFrame([], "ip_address string, access_date date, crawler int, code int, cik long")
    for result in (traffic_filter_summary(lines), co_requested_pairs(lines)):
        assert "Join" not in result._jdf.queryExecution().optimizedPlan().toString()
    assert traffic_filter_summary(lines).where(F.col("lines") > 0).isEmpty()
