"""Live hourly request counts per company, late lines included.

Every counted line must count however late it arrives, so no watermark may
drop it.  Instead of holding all (company, hour, client) keys in streaming
state, each micro-batch writes its partial counts per (cik, hour_start,
ip_address) to its own folder of a partial-counts table; the live result sums
the partials.  A replayed batch rewrites its own folder, so nothing is counted
twice, and the partial table can be compacted at any time by the same sum.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingscope.functions import whole_time
from filingscope.operators.cleaning import STATUS_LIMIT


def counted_lines(lines: DataFrame) -> DataFrame:
    """Successful non-crawler lines with a company and a request time."""
    return (lines.withColumn("whole_time", whole_time("access_date", "access_time"))
            .where((F.col("crawler") == 0) & (F.col("code") < STATUS_LIMIT)
                   & F.col("cik").isNotNull() & F.col("whole_time").isNotNull()))


def partial_counts(lines: DataFrame) -> DataFrame:
    """Lines per (cik, calendar hour, client) of one batch."""
    return (counted_lines(lines)
            .withColumn("hour_start", F.concat(
                F.left(F.col("whole_time").cast("string"), F.lit(13)), F.lit(":00:00")).cast("timestamp_ntz"))
            .groupBy("cik", "hour_start", "ip_address").agg(F.count(F.lit(1)).alias("lines")))


def hourly_stream(lines: DataFrame, out_dir: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        partial_counts(batch).write.mode("overwrite").parquet(
            f"{out_dir.rstrip('/')}/batch={batch_id}")

    writer = lines.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", os.path.join(checkpoint, "query"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    """Requests and distinct clients per (cik, hour_start) so far."""
    per_client = (spark.read.parquet(out_dir).groupBy("cik", "hour_start", "ip_address")
                  .agg(F.sum("lines").alias("lines")))
    return per_client.groupBy("cik", "hour_start").agg(
        F.sum("lines").cast("bigint").alias("requests"),
        F.count("ip_address").alias("clients"))
