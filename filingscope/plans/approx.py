"""Approximate reports: estimates with stated error in one bounded-memory pass."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingscope.operators import approx
from filingscope.plans.common import base_table, base_table_with_line_ids, typed_log

SAMPLE_SEED = 20160101


def approx_unique_clients_per_company_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_unique_clients_per_company(base_table(spark, tables_dir))


def approx_daily_clients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_daily_clients(typed_log(spark, tables_dir))


def approx_top_filings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_filings(base_table(spark, tables_dir))


def approx_size_percentiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_size_percentiles(typed_log(spark, tables_dir))


def sample_base_table_job(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                          seed: int = SAMPLE_SEED) -> DataFrame:
    """A reproducible Bernoulli sample of base_table rows (each kept with ``fraction``)."""
    return approx.sample_lines(base_table_with_line_ids(spark, tables_dir), fraction, seed)
