"""Table writes: snapshots, appends, partition replacement and declarations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _gathered(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Bring the rows of a partition together, so that not every task writes a
    file for every partition; adaptive execution splits the large ones."""
    return df.hint("rebalance", *[F.col(name) for name in partition_by])


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` with ``df`` (a new snapshot)."""
    writer = (_gathered(df, partition_by) if partition_by else df).write
    writer = writer.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return the stored rows."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


# So many partitions' files a task keeps open while it appends rows.
OPEN_PARTITIONS = 16


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the Parquet table at ``path``.

    Spark would have each task sort its rows by partition first, for which it
    must hold or spill all of them.  With a few files open at once, rows are
    written as they come; only those of further partitions are sorted.
    """
    writer = df.write.mode("append")
    if not partition_by:
        writer.parquet(path)
        return
    conf, name = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    former = conf.get(name)
    conf.set(name, str(OPEN_PARTITIONS))
    try:
        writer.partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(name, former)


def replace_partitions(df: DataFrame, path: str, partition_by: list[str], form: str = "parquet",
                       gather: bool = True) -> None:
    """Overwrite only the partitions present in ``df``; others stay as they were.
    ``form`` is the files' format.  Without ``gather``, rows are written by the
    tasks that hold them: for rows that already lie together by partition.

    Spark's dynamic partition overwrite stages the new files and swaps each
    partition in at commit, so a job stopped mid-write leaves the old data.
    """
    rows = _gathered(df, partition_by) if gather else df
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).format(form).save(path))


def overwrite_table(df: DataFrame, table: str) -> None:
    """Replace a catalog table's contents, matching columns by position."""
    df.write.option("partitionOverwriteMode", "static").insertInto(table, overwrite=True)


def append_to_table(df: DataFrame, table: str) -> None:
    """Append to a catalog table, matching columns by position."""
    df.write.insertInto(table)


def create_table_as(df: DataFrame, table: str) -> None:
    """Save a query result as a new catalog table with the query's schema."""
    df.write.saveAsTable(table)


# Declarations of the typed tables: (name, column list, partition columns).
TABLE_DECLARATIONS = [
    ("request_log",
     "line_id BIGINT, file_name STRING, ip_address STRING, access_date DATE, "
     "access_time STRING, time_zone INT, cik BIGINT, accession STRING, extention STRING, "
     "code INT, size BIGINT, idx INT, norefer INT, noagent INT, find INT, crawler INT, "
     "browser STRING", ["access_date"]),
    ("company_extract", "cik BIGINT, name STRING", []),
    ("filing_extract", "accession STRING, cik BIGINT, filing_date DATE, form STRING", []),
    ("processed_logs",
     "ip_address STRING, access_date DATE, access_time STRING, whole_time TIMESTAMP_NTZ, "
     "cik BIGINT, accession STRING, extention STRING", ["access_date"]),
    ("industry", "sic BIGINT, industry_desc STRING, line_no BIGINT", []),
    ("form", "form STRING, form_desc STRING, line_no BIGINT", []),
    ("company", "cik BIGINT, name STRING, sic BIGINT, address STRING, phone STRING, "
                "state_inc STRING, line_no BIGINT", []),
    ("filing", "accession STRING, cik BIGINT, filing_date DATE, form STRING, line_no BIGINT", []),
    ("filing_complete", "cik BIGINT, accession STRING, filing_date DATE, form STRING, "
                        "name STRING", []),
    ("base_table",
     "ip_address STRING, access_date DATE, whole_time TIMESTAMP_NTZ, cik BIGINT, "
     "accession STRING, extention STRING, filing_date DATE, form STRING, name STRING",
     ["access_date"]),
]


def create_tables(spark: SparkSession, database: str, location: str | None = None) -> DataFrame:
    """Declare the database and its typed tables, each only when absent.

    Keys are not declared (Parquet tables cannot hold them); the load enforces
    them instead.  Returns the database's tables after the declarations.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    for name, columns, parts in TABLE_DECLARATIONS:
        partitioned = f" PARTITIONED BY ({', '.join(parts)})" if parts else ""
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}) "
                  f"USING parquet{partitioned}")
    return (spark.sql(f"SHOW TABLES IN {database}")
            .select(F.col("namespace").alias("database"), F.col("tableName").alias("table_name")))
