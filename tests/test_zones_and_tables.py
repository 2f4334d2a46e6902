"""Results do not depend on the session's time zone, nor on files read before."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from filingscope.functions import parse_date, parse_int
from filingscope.sinks.tables import write_table
from filingscope.sources.tables import read_table


def test_added_file_is_seen_in_the_same_session(spark, tmp_path):
    path = f"{tmp_path}/company.parquet"
    spark.range(1).withColumn("p", F.lit(1)).write.partitionBy("p").parquet(path)
    assert read_table(spark, str(tmp_path), "company").count() == 1
    spark.range(2).write.mode("append").parquet(f"{path}/p=1")
    assert read_table(spark, str(tmp_path), "company").count() == 3


def test_partitioned_snapshot_replaces_the_whole_table(spark, tmp_path):
    path = str(tmp_path / "t")
    write_table(spark.range(3).withColumn("p", F.col("id")), path, ["p"])
    write_table(spark.range(1).withColumn("p", F.col("id")), path, ["p"])
    assert spark.read.parquet(path).count() == 1


def test_line_break_after_a_value_is_junk(spark):
    rows = spark.createDataFrame([("200\n", "2016-01-05\n"), ("200", "2016-01-05")], "n string, d string")
    assert rows.select(parse_int("n"), parse_date("d")).collect() == [(None, None), (200, dt.date(2016, 1, 5))]
