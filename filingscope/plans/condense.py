"""Replacing the requests of old published days by daily counts per filing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingscope.plans.daily import publish_days, published_days, read_published
from filingscope.schemas import BASE_TABLE_SCHEMA
from filingscope.sinks.tables import replace_partitions
from filingscope.sources.tables import path_exists

CONDENSED_SCHEMA = ("access_date date, cik long, accession string, form string, filing_date date, name string, "
                    "requests long, clients long")


def daily_counts(requests: DataFrame) -> DataFrame:
    """Requests and different addresses per day and filing."""
    return requests.groupBy("access_date", "cik", "accession", "form", "filing_date", "name").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("ip_address").alias("clients"))


def condense_old_days(spark: SparkSession, output_dir: str, keep_days: int = 7) -> DataFrame:
    """Keep single requests only for the latest ``keep_days`` days that ``run_daily`` published.

    Earlier days move to ``condensed/`` in ``output_dir``, whose whole content is
    returned; in the published table and its export they end empty.  A day is
    emptied only after its counts are stored, so a stopped run is finished by
    running it again, and a run without anything to condense changes nothing.
    A day published anew later replaces its former counts at the next run.
    """
    if keep_days < 0:
        raise ValueError("keep_days must not be negative")
    out = output_dir.rstrip("/")
    days = sorted(published_days(spark, out))
    old = read_published(spark, out).where(F.col("access_date").isin(days[:max(0, len(days) - keep_days)]))
    filled = [row[0] for row in old.select("access_date").distinct().collect()]
    if filled:
        replace_partitions(daily_counts(old), f"{out}/condensed", ["access_date"])
        publish_days(spark, spark.createDataFrame([], BASE_TABLE_SCHEMA), filled, out)
    return read_condensed(spark, out)


def read_condensed(spark: SparkSession, output_dir: str) -> DataFrame:
    """The counts of all condensed days; none before the first run."""
    path = f"{output_dir.rstrip('/')}/condensed"
    if not path_exists(spark, path):
        return spark.createDataFrame([], CONDENSED_SCHEMA)
    return spark.read.schema(CONDENSED_SCHEMA).parquet(path).select("access_date", "cik", "accession", "form",
                                                                    "filing_date", "name", "requests", "clients")
