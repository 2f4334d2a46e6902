"""Appending to a partitioned table: rows are written as they come, not held until all are sorted."""

from __future__ import annotations

from pathlib import Path

from filingscope.sinks.tables import OPEN_PARTITIONS, append_table

SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def test_appended_rows_are_written_before_the_last_one_is_read(spark, tmp_path):
    table = tmp_path / "table"
    begun = spark.sparkContext.accumulator(0)

    def rows(numbers):
        for number in numbers:
            yield number, "x" * 100, number % 3
        begun.add(len({f.parent.name for f in Path(table).rglob("part=*/*.parquet")}))

    made = spark.sparkContext.parallelize(range(200_000), 1).mapPartitions(rows)
    append_table(spark.createDataFrame(made, "id long, text string, part int"), str(table), ["part"])
    assert begun.value == 3
    assert spark.read.parquet(str(table)).count() == 200_000


def test_more_partitions_than_open_files_are_all_appended(spark, tmp_path):
    table, former = str(tmp_path / "table"), spark.conf.get(SETTING)
    parts = 2 * OPEN_PARTITIONS
    rows = spark.range(0, 1000, 1, 2).selectExpr("id", f"nullif(id % {parts}, 0) AS part")
    for _ in range(2):
        append_table(rows, table, ["part"])
    assert spark.conf.get(SETTING) == former
    key = ["id", "part"]
    assert sorted(map(str, spark.read.parquet(table).select(key).collect())) == sorted(map(str, rows.union(rows).collect()))
