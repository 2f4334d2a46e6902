"""Log lines stay where they are read while cleaning rules are applied."""

from __future__ import annotations

import pytest

from filingscope.operators.cleaning import clean_logs
from filingscope.operators.staging import stage_request_log
from filingscope.session import measured_side
from filingscope.sources.tables import spread


@pytest.fixture()
def unestimated(spark):
    """Without estimates of size, as with a large log, only explicit broadcasts remain."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_cleaning_does_not_shuffle_the_log(unestimated, small_dir):
    raw = unestimated.read.parquet(f"{small_dir}/request_log.parquet")
    plan = clean_logs(stage_request_log(raw))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_only_few_rows_are_broadcast(unestimated):
    rows = unestimated.range(20)
    for limit, join in ((20, "BroadcastHashJoin"), (19, "SortMergeJoin")):
        joined = unestimated.range(100).join(measured_side(rows, limit), "id", "left_semi")
        assert join in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 20


def test_only_inputs_that_leave_cores_idle_are_shuffled(spark):
    cores = spark.sparkContext.defaultParallelism
    assert spread(spark.range(0, 100, 1, cores - 1)).rdd.getNumPartitions() == cores - 1
    assert spread(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == cores
