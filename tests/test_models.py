"""Learned models meet their quality bounds on data that they were not fitted on."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from filingscope.plans import models
from filingscope.plans.common import base_table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def large_dir() -> str:
    return os.path.join(data_root(), "sf0.1")


def test_robot_classifier_on_held_out_clients(spark, large_dir, tmp_path):
    scores = models.robot_classifier_job(spark, large_dir, str(tmp_path))
    metrics = json.loads(spark.read.text(f"{tmp_path}/metrics.json").first()[0])
    assert metrics["heldout_clients"] >= 50
    assert metrics["heldout_auc"] >= 0.9 and metrics["heldout_accuracy"] >= 0.9
    assert scores.where("p_robot IS NULL OR p_robot NOT BETWEEN 0 AND 1").isEmpty()


def test_forecast_beats_the_day_before(spark, large_dir):
    days = (base_table(spark, large_dir).groupBy("cik")
            .agg(F.count_if(F.col("access_date") == "2016-01-13").alias("before"),
                 F.count_if(F.col("access_date") == "2016-01-14").alias("actual")))
    error, naive, least = (models.forecast_company_requests_job(spark, large_dir).join(days, "cik")
                           .agg(F.sum(F.abs(F.col("forecast") - F.col("actual"))),
                                F.sum(F.abs(F.col("before") - F.col("actual"))), F.min("forecast")).first())
    assert error <= 0.9 * naive and least >= 0


def test_segments_read_the_log_once(spark, small_dir):
    segments = models.client_behavior_clusters_job(spark, small_dir)
    assert "FileScan" not in segments._jdf.queryExecution().executedPlan().toString()
    assert segments.where("segment IS NULL").isEmpty() and not segments.isEmpty()
