"""Jobs that learn from the data: robot scoring, demand forecasts, segments."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from filingscope.operators import models
from filingscope.plans.common import LOG_FIRST_DAY, base_table, typed_log
from filingscope.session import scratch_dir
from filingscope.sources.tables import read_table

TRAIN_LAST_DAY = "2016-01-13"


def robot_classifier_job(spark: SparkSession, tables_dir: str,
                         model_dir: str | None = None) -> DataFrame:
    """Score every client address in the log with p_robot.

    Trains on the reviewed addresses (a random fifth held out), saves the
    fitted pipeline and a ``metrics.json`` with held-out AUC and accuracy under
    ``model_dir`` (default: a new folder under the shared checkpoint folder).
    """
    features = models.client_features(typed_log(spark, tables_dir)).cache()
    labels = read_table(spark, tables_dir, "client_label")
    model, metrics = models.train_robot_classifier(features, labels)
    target = model_dir or scratch_dir(spark, "robot-model")
    model.write().overwrite().save(f"{target}/pipeline")
    spark.createDataFrame([(json.dumps(metrics),)], "metrics string") \
        .coalesce(1).write.mode("overwrite").text(f"{target}/metrics.json")
    return models.score_clients(model, features)


def forecast_company_requests_job(spark: SparkSession, tables_dir: str,
                                  last_train_day: str = TRAIN_LAST_DAY) -> DataFrame:
    """Each company's forecast human requests on the day after ``last_train_day``."""
    forecast, _ = models.forecast_company_requests(
        base_table(spark, tables_dir), LOG_FIRST_DAY, last_train_day)
    return forecast


def client_behavior_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Behaviour segment (scraper, researcher, casual) of every client address."""
    return models.client_segments(models.client_features(typed_log(spark, tables_dir)))
