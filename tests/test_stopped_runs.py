"""Work that stops half way, or is asked for twice, ends as if it ran once."""

from __future__ import annotations

import uuid

import pytest
from filingscope.sinks.tables import create_tables
from filingscope.streaming.base_table import close_remaining_days
from tests.compare import rows_of_spark


def test_declaring_tables_twice_keeps_their_rows(spark, tmp_path):
    database = f"declared_{uuid.uuid4().hex[:8]}"
    first = rows_of_spark(create_tables(spark, database, str(tmp_path)))
    spark.sql(f"INSERT INTO {database}.form VALUES ('10-K', 'Annual report', 1)")
    assert rows_of_spark(create_tables(spark, database, str(tmp_path))) == first
    assert spark.table(f"{database}.form").collect() == [("10-K", "Annual report", 1)]
