"""Jobs over stored log archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingscope.session import scratch_dir
from filingscope.sinks.tables import append_table, write_table
from filingscope.sources.archives import archive_lines, typed_archive_lines, unreadable_archives
from filingscope.sources.tables import path_exists, read_table, spread


def read_zipped_logs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw data lines of every readable archive, with archive, member and position."""
    return archive_lines(spread(read_table(spark, tables_dir, "log_archive")))


def unreadable_archives_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives that cannot be read completely, with the reason."""
    return unreadable_archives(read_table(spark, tables_dir, "log_archive"))


def ingest_log_archives_job(spark: SparkSession, tables_dir: str,
                            log_table: str | None = None,
                            quarantine: str | None = None) -> DataFrame:
    """Typed rows of every readable archive, keyed by (archive_name, line_number).

    Appends the rows to the typed log table ``log_table`` (partitioned by
    access_date) and records the unreadable archives in ``quarantine``; both are
    new shared folders if not given.  Archives that the log table already holds
    are not appended again.  Returns the log table.
    """
    archives = spread(read_table(spark, tables_dir, "log_archive"))
    log_table = log_table or scratch_dir(spark, "archived-log")
    new, schema = archives, typed_archive_lines(archives).schema
    if path_exists(spark, log_table):
        held = spark.read.schema(schema).parquet(log_table).select("archive_name").distinct()
        new = archives.join(held, "archive_name", "left_anti")
    append_table(typed_archive_lines(new), log_table, ["access_date"])
    write_table(unreadable_archives(archives), quarantine or scratch_dir(spark, "quarantine"))
    return spark.read.schema(schema).parquet(log_table).select(*schema.names)
