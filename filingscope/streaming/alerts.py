"""Live alerts for clients reaching the daily request limit.

Each batch adds its line counts per client-day to a table by date, under the
query's checkpoint.  With the counts of earlier batches for the same dates, this
tells which client-days reach the limit now; only for those is the limit-th line
looked up.  So a batch costs about as much as the lines of its own days, and a
very busy client's lines are counted before they are shuffled.  A replayed batch
writes its own counts and alerts again, so an alert is raised once even across
restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingscope.operators.cleaning import REQUEST_LIMIT
from filingscope.sources.tables import path_exists

ALERT_SCHEMA = "ip_address string, access_date date, alert_line_id long, lines long, raised_now boolean"
_COUNTS_SCHEMA = "ip_address string, added long, batch long, access_date date"


def _same_client_day(left: DataFrame, right: DataFrame):
    return (left["ip_address"] == right["ip_address"]) & left["access_date"].eqNullSafe(right["access_date"])


def bot_alerts(lines: DataFrame, batch_id: int, counts_dir: str, earlier: DataFrame,
               limit: int = REQUEST_LIMIT) -> DataFrame:
    """Alerts from one batch of typed log lines (ip_address, access_date, line_id):
    a row for each of its client-days that is at the limit, with its running line count.

    Counts are kept in ``counts_dir``; ``earlier`` holds the alerts of the batches before.
    """
    spark = lines.sparkSession
    lines = lines.where(F.col("ip_address").isNotNull()).select("ip_address", "access_date", "line_id")
    (lines.groupBy("ip_address", "access_date").agg(F.count(F.lit(1)).alias("added"))
     .write.mode("overwrite").partitionBy("access_date").parquet(f"{counts_dir}/batch={batch_id}"))
    counts = spark.read.schema(_COUNTS_SCHEMA).parquet(counts_dir).where(F.col("batch") <= batch_id)
    days = [row[0] for row in counts.where(F.col("batch") == batch_id).select("access_date").distinct().collect()]
    of_days = F.col("access_date").isin([F.lit(day) for day in days if day is not None])
    if None in days:
        of_days = of_days | F.col("access_date").isNull()
    now = F.coalesce(F.sum(F.when(F.col("batch") == batch_id, F.col("added"))), F.lit(0))
    reached = (counts.where(of_days).groupBy("ip_address", "access_date")
               .agg(F.sum("added").alias("lines"), now.alias("now"))
               .where((F.col("now") > 0) & (F.col("lines") >= limit))
               .withColumn("needed", limit - F.col("lines") + F.col("now")))
    raised = reached.where(F.col("needed") > 0)
    place = F.row_number().over(Window.partitionBy("ip_address", "access_date").orderBy("line_id"))
    first = (lines.join(raised, _same_client_day(lines, raised), "left_semi")
             .withColumn("place", place).where(F.col("place") <= limit))
    found = (first.join(raised, _same_client_day(first, raised) & (first["place"] == raised["needed"]))
             .select(first["ip_address"], first["access_date"], F.col("line_id").alias("alert_line_id"), "lines",
                     F.lit(True).alias("raised_now")))
    before = earlier.where("raised_now").select("ip_address", "access_date", "alert_line_id")
    again = reached.where(F.col("needed") <= 0)
    return found.unionByName(again.join(before, _same_client_day(again, before)).select(
        again["ip_address"], again["access_date"], "alert_line_id", "lines", F.lit(False).alias("raised_now")))


def alert_stream(lines: DataFrame, out_dir: str, checkpoint: str, limit: int = REQUEST_LIMIT,
                 trigger: dict | None = None) -> StreamingQuery:
    """Write alert updates to ``out_dir/batch=<id>`` (a replayed batch rewrites
    its own folder)."""
    out = out_dir.rstrip("/")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        earlier = (spark.read.schema(f"{ALERT_SCHEMA}, batch long").parquet(out).where(F.col("batch") < batch_id)
                   if path_exists(spark, out) else spark.createDataFrame([], ALERT_SCHEMA))
        alerts = bot_alerts(batch, batch_id, os.path.join(checkpoint, "counts"), earlier, limit)
        alerts.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = lines.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", os.path.join(checkpoint, "query"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per alerted client-day with its latest line count."""
    updates = spark.read.parquet(out_dir)
    return (updates.groupBy("ip_address", "access_date")
            .agg(F.min("alert_line_id").alias("alert_line_id"), F.max("lines").alias("lines")))
