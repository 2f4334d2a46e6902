"""Splitting each person's requests into sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SESSION_GAP_SECONDS = 30 * 60


def client_sessions(processed_logs: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """One row per session: a client's requests ordered by time, cut wherever
    the silence before a request exceeds ``gap_seconds`` (exactly the gap
    continues the session).  Sessions may cross midnight.

    The window partitions by client only; the cleaning rule caps a client at 49
    requests a day, so a partition holds at most 49 rows per day of the span.
    """
    rows = processed_logs.where(F.col("whole_time").isNotNull())
    order = Window.partitionBy("ip_address").orderBy("whole_time")
    # Times have no zone; their difference must not depend on the session's.
    gap = F.col("whole_time") - F.lag("whole_time").over(order)
    longest = F.make_dt_interval(secs=F.lit(gap_seconds))
    starts = rows.withColumn("__start", F.when(gap.isNull() | (gap > longest), 1).otherwise(0))
    numbered = starts.withColumn(
        "__session", F.sum("__start").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("ip_address", "__session").agg(
        F.min("whole_time").alias("session_start"), F.max("whole_time").alias("session_end"),
        F.count(F.lit(1)).alias("requests"),
        F.count_distinct("cik", "accession").alias("filings")
    ).select("ip_address", "session_start", "session_end", "requests", "filings")
