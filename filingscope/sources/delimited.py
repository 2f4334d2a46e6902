"""Readers for the delimited text files the pipeline starts from.

All readers take every column as text and leave typing to
``filingscope.functions``: integers in the logs are written as ``200`` or
``200.0`` file by file, and a typed CSV reader would turn the second form into
NULL.  ``inferSchema`` is never used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingscope.functions import clean_text, null_if_token, parse_date, parse_int
from filingscope.schemas import LOG_FIELDS, RAW_LOG_SCHEMA


def _all_strings(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def read_access_logs(spark: SparkSession, path: str) -> DataFrame:
    """Daily log files: comma-separated, one header line, no quoting.

    Fields bind by position; a short line (14 fields) gets NULL for the missing
    ``browser`` and fields past the fifteenth are ignored.  Returns the fifteen
    raw text fields plus ``file_name`` (the file's base name) and ``line_id``
    (increasing with the position of the line within its file).
    """
    raw = (spark.read.schema(RAW_LOG_SCHEMA)
           .options(header=True, quote="", escape="", mode="PERMISSIVE",
                    ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
           .csv(path))
    return (raw
            .withColumn("file_name", F.regexp_extract(
                F.col("_metadata.file_path"), r"([^/]+)$", 1))
            .withColumn("loaded_at", F.col("_metadata.file_modification_time")
                        .cast("timestamp_ntz"))
            .withColumn("line_id", F.monotonically_increasing_id())
            .select("line_id", "file_name", "loaded_at", *LOG_FIELDS))


def read_dimension(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A pipe-separated dimension file with one header line; ``\\N`` is NULL.

    Fields bind by position to ``schema``; integer columns are read with the
    tolerant integer rule (junk becomes NULL, the line stays).  ``line_no``
    increases with the position of a line within its file, so that "first copy
    wins" has a stable order.  Spark's CSV reader also maps an empty field to
    NULL.
    """
    names = [f.name for f in schema.fields]
    df = (spark.read.schema(_all_strings(names))
          .options(sep="|", header=True, quote="", escape="", nullValue=r"\N",
                   ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
          .csv(path))
    typed = [parse_int(F.col(f.name), "bigint").alias(f.name)
             if isinstance(f.dataType, T.LongType | T.IntegerType) else F.col(f.name)
             for f in schema.fields]
    return df.select(*typed, F.monotonically_increasing_id().alias("line_no"))


# Stands for a missing field while reading; no text holds it.
_MISSING = "\0missing\0"


def _typed(column: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, T.LongType | T.IntegerType):
        return parse_int(column, data_type.simpleString())
    return parse_date(column) if isinstance(data_type, T.DateType) else column


def read_extract(spark: SparkSession, path: str, schema: T.StructType, quoted: bool = True) -> DataFrame:
    """The typed rows of a headerless comma-separated extract (a folder of text files).

    Reads what ``sinks.text.export_extract`` writes.  Quoted fields may hold
    commas, quotes and line breaks; a missing field is NULL and ``""`` an empty
    text.  Without quotes, fields split at every comma and ``\\N`` is NULL.
    A file of the quoted form is read by one task, as its records can span lines.
    """
    if quoted:
        options = {"header": False, "multiLine": True, "lineSep": "\n", "quote": '"', "escape": '"', "nullValue": _MISSING,
                   "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "mode": "FAILFAST"}
        fields = spark.read.schema(_all_strings(schema.names)).options(**options).csv(path)
    else:
        parts = F.split("value", ",", -1)
        fields = spark.read.option("lineSep", "\n").text(path).select(*[
            null_if_token(parts[i], r"\N").alias(name) for i, name in enumerate(schema.names)])
    return fields.select(*[_typed(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])


def read_key_list(spark: SparkSession, path: str) -> DataFrame:
    """A one-column key list with a header; readable keys become ``cik`` (long)."""
    keys = (spark.read.schema(_all_strings(["cik"]))
            .options(header=True, ignoreLeadingWhiteSpace=False,
                     ignoreTrailingWhiteSpace=False)
            .csv(path))
    return keys.select(parse_int(F.trim(clean_text("cik")), "bigint").alias("cik")) \
        .where(F.col("cik").isNotNull())
