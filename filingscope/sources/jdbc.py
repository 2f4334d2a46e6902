"""Snapshots of relational tables over JDBC, read in parallel key ranges.

A single-connection extract reads a table in one task.  Here the key range is
asked of the database first (one small aggregate query), then Spark splits it
into ``num_partitions`` ranges read in parallel; a column list is pushed down
as the query's projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_bounds(spark: SparkSession, url: str, table: str, column: str,
               properties: dict[str, str]) -> tuple[int, int] | None:
    """(min, max) of ``column`` computed by the database; None for an empty table."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    properties: dict[str, str] | None = None,
                    partition_column: str | None = None, num_partitions: int = 8,
                    fetch_size: int = 10_000) -> DataFrame:
    """A whole table; with ``partition_column`` (an integer key) it is read in
    ``num_partitions`` parallel ranges between the key's bounds."""
    props = {"fetchsize": str(fetch_size), **(properties or {})}
    if partition_column:
        bounds = key_bounds(spark, url, table, partition_column, props)
        if bounds is not None:
            low, high = bounds
            return spark.read.jdbc(url, table, column=partition_column, lowerBound=low,
                                   upperBound=high + 1, numPartitions=num_partitions,
                                   properties=props)
    return spark.read.jdbc(url, table, properties=props)


def read_jdbc_columns(spark: SparkSession, url: str, table: str, columns: list[str],
                      **options) -> DataFrame:
    """Chosen columns of a table; Spark sends only these columns to the database."""
    return read_jdbc_table(spark, url, table, **options).select(*columns)


def snapshot_dimensions(spark: SparkSession, url: str, properties: dict[str, str],
                        num_partitions: int = 8) -> tuple[DataFrame, DataFrame]:
    """(Filing, Company(cik, name)) snapshots, both read in ranges of ``cik``."""
    filing = read_jdbc_table(spark, url, "Filing", properties, "cik", num_partitions)
    company = read_jdbc_columns(spark, url, "Company", ["cik", "name"], properties=properties,
                                partition_column="cik", num_partitions=num_partitions)
    return filing, company
