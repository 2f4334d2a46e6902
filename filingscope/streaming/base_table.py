"""Building base_table continuously, publishing each day once it is complete.

Lines are staged as they arrive (``streaming.staging``: redelivered files
replace earlier deliveries).  A day's rows depend on that day's full client
counts, so a day d is published only when no more of its lines can come:
lines dated d arrive in the files of days d to d + ``late_days``, and a
file of day f is staged during day f + 1, so d is complete once lines staged
at or after the start of day d + ``late_days`` + 2 have been seen.  The end of
the input completes every day (``close_remaining_days``).  Publishing replaces
the day's partition, so a replayed batch or a late redelivery republishes the
same or corrected rows and never adds duplicates.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from filingscope.plans.daily import (
    publish_days,
    published_days,
    read_published,
    rows_for_days,
)
from filingscope.streaming.staging import deliveries_in, merge_batch, path_exists, read_staged

LATE_DAYS = 2


def _dates(rows: DataFrame) -> set[dt.date]:
    return {r[0] for r in rows.select("access_date").distinct().collect() if r[0] is not None}


def _days_of_files(spark: SparkSession, staged_dir: str, files: list[str], days: set[dt.date]) -> set[dt.date]:
    """Those of ``days`` that the staged lines of ``files`` are dated."""
    if not files or not days or not path_exists(spark, staged_dir):
        return set()
    staged = read_staged(spark, staged_dir)
    return _dates(staged.where(F.col("file_name").isin(files) & F.col("access_date").isin(list(days))))


def _longest_run(days: set[dt.date]) -> tuple[dt.date, dt.date]:
    """First and last day of the longest unbroken run in ``days``."""
    runs: list[list[dt.date]] = []
    for day in sorted(days):
        if runs and day - runs[-1][-1] == dt.timedelta(days=1):
            runs[-1].append(day)
        else:
            runs.append([day])
    longest = max(runs, key=len)
    return longest[0], longest[-1]


def _maybe_unpublished(staged: DataFrame, published: set[dt.date], through: dt.date | None) -> DataFrame:
    """Staged lines up to ``through`` (all when None), without most of those of ``published`` days.

    The days left out are one range, so the scan skips the files of days published long ago.
    """
    if through is not None:
        staged = staged.where(F.col("access_date") <= F.lit(through))
    if published:
        first, last = _longest_run(published)
        staged = staged.where((F.col("access_date") < F.lit(first)) | (F.col("access_date") > F.lit(last)))
    return staged


def publish_complete_days(spark: SparkSession, staged_dir: str, filing_complete: DataFrame,
                          output_dir: str, through: dt.date | None,
                          changed: set[dt.date] = frozenset()) -> list[dt.date]:
    """Publish every staged day up to ``through`` (all when None) that is not
    published yet, and again those published days that are ``changed``."""
    out = output_dir.rstrip("/")
    staged = read_staged(spark, staged_dir)
    published = published_days(spark, out)
    days = _dates(_maybe_unpublished(staged, published, through)) - published
    days |= published & changed
    if not days:
        return []
    publish_days(spark, rows_for_days(staged, filing_complete, days), days, out)
    return sorted(days)


def base_table_stream(lines: DataFrame, filing_complete: DataFrame, output_dir: str,
                      checkpoint: str, late_days: int = LATE_DAYS,
                      trigger: dict | None = None) -> StreamingQuery:
    """Stage a stream of raw log lines and publish days as they complete."""
    out = output_dir.rstrip("/")
    staged_dir = f"{out}/staged_log"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        deliveries = deliveries_in(batch)
        files = [name for name, _, _ in deliveries]
        newest = max((last for _, _, last in deliveries if last is not None), default=None)
        # Published days of which the batch's files held lines before or hold some now.
        published = published_days(spark, out)
        changed = _days_of_files(spark, staged_dir, files, published)
        merge_batch(batch, batch_id, staged_dir, checkpoint, deliveries)
        changed |= _days_of_files(spark, staged_dir, files, published)
        if newest is not None:
            through = newest.date() - dt.timedelta(days=late_days + 2)
            publish_complete_days(spark, staged_dir, filing_complete, out, through, changed)

    writer = lines.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", os.path.join(checkpoint, "query"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def close_remaining_days(spark: SparkSession, filing_complete: DataFrame,
                         output_dir: str) -> list[dt.date]:
    """At the end of the input: publish every staged day not yet published."""
    out = output_dir.rstrip("/")
    return publish_complete_days(spark, f"{out}/staged_log", filing_complete, out, None)


__all__ = ["base_table_stream", "close_remaining_days", "read_published"]
