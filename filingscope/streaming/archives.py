"""Continuous ingest of log archives as they land.

Each micro-batch unpacks and types its archives (as the batch ingest does)
and writes the rows, and the names of unreadable archives, into folders named
by the batch id.  The file source's checkpoint assigns every archive to
exactly one batch, and a replayed batch rewrites its own folders, so each
archive is handled once across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from filingscope.sources.archives import typed_archive_lines, unreadable_archives


def archive_stream(archives: DataFrame, out_dir: str, checkpoint: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Ingest a stream of (archive_name, content) rows into ``out_dir``."""
    out = out_dir.rstrip("/")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("archive_name", "content").cache()
        typed_archive_lines(batch).write.mode("overwrite").parquet(f"{out}/rows/batch={batch_id}")
        unreadable_archives(batch).write.mode("overwrite").parquet(
            f"{out}/quarantine/batch={batch_id}")
        batch.unpersist()

    writer = archives.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", os.path.join(checkpoint, "query"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/rows").drop("batch")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir.rstrip('/')}/quarantine").drop("batch")
