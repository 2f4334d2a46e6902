"""Reading the stored project tables (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


_READS: dict[tuple[str, str], tuple[tuple, DataFrame]] = {}


def located(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it names it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, pattern: str) -> bool:
    """Whether any file or folder matches ``pattern``, on any file system Spark reads."""
    fs, path = located(spark, pattern)
    return bool(fs.globStatus(path))


def paths_in(spark: SparkSession, pattern: str) -> set[str]:
    """Every path that matches ``pattern``."""
    fs, path = located(spark, pattern)
    return {status.getPath().toString() for status in fs.globStatus(path) or []}


def _modified(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = located(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table.  Parquet keeps filters and column pruning at the scan.

    While neither the list of files, in all partitions, nor the dataset's
    modification time changes, a session gets the same DataFrame again, so
    plans built on it can be shared.
    """
    path = table_path(tables_dir, name)
    key = (spark.sparkContext.applicationId, path)
    fresh = spark.read.parquet(path)
    stamp = (_modified(spark, path), hash(tuple(sorted(fresh.inputFiles()))))
    hit = _READS.get(key)
    if hit is None or hit[0] != stamp:
        hit = (stamp, fresh)
        _READS[key] = hit
    return hit[1]


def spread(df: DataFrame) -> DataFrame:
    """Spread an input that would leave half of the session's cores idle or more.

    A small dataset stored as one Parquet row group is read by one task; the
    per-line work after it (text parsing, unpacking) would then run on one
    core.  Large inputs arrive in about as many splits as there are cores, or
    more; shuffling all their lines to use a few more cores would not pay.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() <= cores:
        return df.repartition(cores)
    return df
