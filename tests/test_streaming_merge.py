"""Merging staged micro-batches: a redelivered file replaces the earlier
delivery, a delivery split over batches is kept whole, and replaying a batch
changes nothing.  All log lines here are made up for the test."""

from __future__ import annotations

import datetime as dt
import shutil

from filingscope.schemas import STAGED_LOG_SCHEMA
from filingscope.sinks.tables import replace_partitions
from filingscope.streaming.staging import merge_batch, read_staged

FIRST = dt.datetime(2016, 1, 2, 1, 0, 0)
LATER = dt.datetime(2016, 1, 3, 9, 0, 0)


def _line(line_id, file_name, loaded_at, ip):
    return (line_id, file_name, loaded_at, ip, "2016-01-01", "00:00:01", "0", "100",
            "0000000100-15-000001", ".txt", "200", "5", "0", "0", "0", "0", "0", "")


def _batch(spark, rows):
    return spark.createDataFrame(rows, STAGED_LOG_SCHEMA)


def _ids(spark, table):
    return sorted(r["line_id"] for r in read_staged(spark, table).collect())


def test_merge_replaces_redelivered_files(spark, tmp_path):
    table, work = str(tmp_path / "staged"), str(tmp_path / "work")
    a = "log20160101_w000.csv"
    b = "log20160101_w001.csv"
    merge_batch(_batch(spark, [_line(1, a, FIRST, "1.1.1.x"), _line(2, a, FIRST, "1.1.1.y"),
                               _line(3, b, FIRST, "2.2.2.x")]), 0, table, work)
    # The rest of file a's first delivery arrives in the next batch.
    merge_batch(_batch(spark, [_line(4, a, FIRST, "1.1.1.z")]), 1, table, work)
    assert _ids(spark, table) == [1, 2, 3, 4]
    # File a is delivered again: its earlier lines go, file b stays.
    redelivery = _batch(spark, [_line(10, a, LATER, "1.1.1.x"), _line(11, a, LATER, "1.1.1.y")])
    merge_batch(redelivery, 2, table, work)
    assert _ids(spark, table) == [3, 10, 11]
    # Replaying the same batch (as after a failure) gives the same table.
    merge_batch(redelivery, 2, table, work)
    assert _ids(spark, table) == [3, 10, 11]
    typed = {r["line_id"]: r for r in read_staged(spark, table).collect()}
    assert typed[10]["code"] == 200 and typed[10]["browser"] is None


def test_each_line_of_a_batch_is_read_twice_and_written_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    rows = [_line(i, f"log2016010{i % 3 + 1}_w000.csv", FIRST, "1.1.1.x") for i in range(9)]
    batch = spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), STAGED_LOG_SCHEMA)
    merge_batch(batch, 0, str(tmp_path / "staged"), str(tmp_path / "work"))
    assert read.value == 2 * len(rows)
    assert not (tmp_path / "work").exists()
    assert _ids(spark, str(tmp_path / "staged")) == list(range(9))


def test_stop_while_partitions_are_swapped_loses_no_line(spark, tmp_path):
    table, work = str(tmp_path / "staged"), str(tmp_path / "work")
    a, b, c = (f"log20160101_w00{i}.csv" for i in range(3))
    merge_batch(_batch(spark, [_line(1, a, FIRST, "1.1.1.x"), _line(2, b, FIRST, "1.1.1.x"),
                               _line(3, c, LATER, "1.1.1.x")]), 0, table, work)
    # File a's delivery goes on, b is delivered again, and of c a former delivery arrives late.
    batch = _batch(spark, [_line(4, a, FIRST, "1.1.1.x"), _line(5, b, LATER, "1.1.1.x"), _line(6, c, FIRST, "1.1.1.x")])
    merge_batch(batch, 1, table, work)
    assert _ids(spark, table) == [1, 3, 4, 5]
    for name in (a, c):  # as if stopped after the old partitions were removed
        shutil.rmtree(tmp_path / "staged" / f"file_name={name}")
    merge_batch(batch, 1, table, work)
    assert _ids(spark, table) == [1, 3, 4, 5]


def test_lines_without_file_or_time_and_former_deliveries_of_a_batch_are_dropped(spark, tmp_path):
    table, work = str(tmp_path / "staged"), str(tmp_path / "work")
    a, b = "log20160101_w000.csv", "log20160101_w001.csv"
    rows = [_line(1, a, FIRST, "1.1.1.x"), _line(2, a, LATER, None), _line(2, a, LATER, None),
            _line(3, a, None, "1.1.1.x"), _line(4, None, LATER, "1.1.1.x"), _line(5, b, None, "1.1.1.x")]
    merge_batch(_batch(spark, rows), 0, table, work)
    assert _ids(spark, table) == [2, 2]
    merge_batch(_batch(spark, rows[3:]), 1, table, work)  # nothing to merge
    merge_batch(_batch(spark, []), 2, table, work)
    assert _ids(spark, table) == [2, 2]


def test_partitions_can_be_written_where_their_rows_lie(spark, tmp_path):
    table = str(tmp_path / "table")
    rows = spark.range(0, 30, 1, 3).selectExpr("id", "'a' AS part")
    replace_partitions(rows.selectExpr("id", "'b' AS part"), table, ["part"])
    for _ in range(2):  # the second time replaces the first
        replace_partitions(rows, table, ["part"], gather=False)
    assert spark.read.parquet(table).groupBy("part").count().orderBy("part").collect() == [("a", 30), ("b", 30)]
    assert len(list((tmp_path / "table" / "part=a").glob("*.parquet"))) == 3  # one file per task: no shuffle
