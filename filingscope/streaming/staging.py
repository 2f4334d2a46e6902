"""Continuous staging of log lines, with redelivered files replacing earlier ones.

Each micro-batch is typed and merged into a typed table partitioned by
``file_name``.  For every file the batch touches, the merge keeps only the
lines of the file's latest delivery (``loaded_at``), combining earlier parts
of that delivery already staged with the batch's lines, and replaces just
those file partitions.

Restart safety: rows carry the id of the batch that staged them, and a batch
ignores rows from its own or later ids when merging, so a batch replayed
after a failure gives the same result.  A batch of whole deliveries is written
straight into the table, since a replay reads it from the stream again.  If
lines of earlier batches stay, or a file comes more than once, the merged rows
are first written to a per-batch folder under the query's checkpoint location
and only then swapped into the table, so a stop during the swap is repaired by
the replay.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from filingscope.operators.staging import latest_deliveries, type_log_fields
from filingscope.schemas import TYPED_LOG_SCHEMA
from filingscope.sinks.tables import replace_partitions

TYPED_COLUMNS = [f.name for f in TYPED_LOG_SCHEMA.fields]


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def _complete(spark: SparkSession, path: str) -> bool:
    """A finished (non-partitioned) write: its ``_SUCCESS`` marker exists."""
    return path_exists(spark, path + "/_SUCCESS")


def _staged_schema(typed: DataFrame) -> T.StructType:
    """Schema of the staged table as read back: file_name is the partition column."""
    fields = [f for f in typed.schema.fields if f.name != "file_name"]
    return T.StructType([*fields, T.StructField("file_name", T.StringType())])


def deliveries_in(batch: DataFrame) -> list[Row]:
    """For each file of a batch, the times of its ``first`` and ``last`` delivery."""
    times = F.col("loaded_at")
    return batch.groupBy("file_name").agg(F.min(times).alias("first"), F.max(times).alias("last")).collect()


def merge_batch(batch: DataFrame, batch_id: int, table_dir: str, work_dir: str,
                deliveries: list[Row] | None = None) -> list[str]:
    """Merge one batch of raw staged lines into the typed table; returns the
    file names it replaced.  ``deliveries`` are those in the batch, if known.

    Every use of a batch reads all of its files again: mostly once for the names
    and times of its deliveries, and once to write its lines.
    """
    spark = batch.sparkSession
    deliveries = deliveries_in(batch) if deliveries is None else deliveries
    newest = {name: last for name, _, last in deliveries if name is not None and last is not None}
    if not newest:
        return []
    typed = type_log_fields(batch, keep=("line_id", "file_name", "loaded_at")) \
        .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    merged = f"{work_dir.rstrip('/')}/merge/batch={batch_id}"
    if not _complete(spark, merged):
        combined, whole = typed, all(first == last for _, first, last in deliveries)
        if path_exists(spark, table_dir):
            earlier = (spark.read.schema(_staged_schema(typed)).parquet(table_dir)
                       .where(F.col("file_name").isin(list(newest)) & (F.col("batch_id") < batch_id)))
            held = latest_deliveries(earlier).collect()
            if any(time >= newest[name] for name, time in held):
                combined, whole = earlier.unionByName(typed), False
        if whole:
            known = F.col("file_name").isNotNull() & F.col("loaded_at").isNotNull()
            replace_partitions(typed.where(known), table_dir, ["file_name"], gather=False)
            return list(newest)
        # One row for each file: the lines need no shuffle.
        latest = F.broadcast(latest_deliveries(combined))
        combined.join(latest, ["file_name", "loaded_at"], "left_semi").write.mode("overwrite").parquet(merged)
    # The lines of a log file arrive, and were written, together.
    replace_partitions(spark.read.parquet(merged), table_dir, ["file_name"], gather=False)
    return list(newest)


def stage_stream(lines: DataFrame, table_dir: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Start staging a stream of raw log lines (the ``request_log`` columns)
    into ``table_dir``; progress is kept under ``checkpoint``."""
    def on_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table_dir, checkpoint)

    writer = lines.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", os.path.join(checkpoint, "query"))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


def read_staged(spark: SparkSession, table_dir: str) -> DataFrame:
    """The staged typed log, in the seventeen columns of the batch staging job."""
    return spark.read.schema(TYPED_LOG_SCHEMA).parquet(table_dir).select(*TYPED_COLUMNS)
