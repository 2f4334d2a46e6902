"""Column lists and schemas of the tables the jobs read and publish.

Log fields bind by position, so the order of ``LOG_FIELDS`` is part of the
file format.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fifteen comma-separated fields of a log line, in file order.
LOG_FIELDS = [
    "ip_address", "access_date", "access_time", "time_zone", "cik", "accession",
    "extention", "code", "size", "idx", "norefer", "noagent", "find", "crawler",
    "browser",
]

# Integer fields of the log and the Spark type each is read into.
LOG_INT_FIELDS = {
    "time_zone": "int", "cik": "bigint", "code": "int", "size": "bigint",
    "idx": "int", "norefer": "int", "noagent": "int", "find": "int",
    "crawler": "int",
}

RAW_LOG_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in LOG_FIELDS])

STAGED_LOG_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()),
     T.StructField("file_name", T.StringType()),
     T.StructField("loaded_at", T.TimestampNTZType())]
    + list(RAW_LOG_SCHEMA.fields))

TYPED_LOG_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("ip_address", T.StringType()),
    T.StructField("access_date", T.DateType()),
    T.StructField("access_time", T.StringType()),
    T.StructField("time_zone", T.IntegerType()),
    T.StructField("cik", T.LongType()),
    T.StructField("accession", T.StringType()),
    T.StructField("extention", T.StringType()),
    T.StructField("code", T.IntegerType()),
    T.StructField("size", T.LongType()),
    T.StructField("idx", T.IntegerType()),
    T.StructField("norefer", T.IntegerType()),
    T.StructField("noagent", T.IntegerType()),
    T.StructField("find", T.IntegerType()),
    T.StructField("crawler", T.IntegerType()),
    T.StructField("browser", T.StringType()),
])

PROCESSED_LOGS_COLUMNS = [
    "ip_address", "access_date", "access_time", "whole_time", "cik", "accession",
    "extention",
]

FILING_COMPLETE_COLUMNS = ["cik", "accession", "filing_date", "form", "name"]

BASE_TABLE_COLUMNS = [
    "ip_address", "access_date", "whole_time", "cik", "accession", "extention",
    "filing_date", "form", "name",
]

BASE_TABLE_SCHEMA = T.StructType([
    T.StructField("ip_address", T.StringType()),
    T.StructField("access_date", T.DateType()),
    T.StructField("whole_time", T.TimestampNTZType()),
    T.StructField("cik", T.LongType()),
    T.StructField("accession", T.StringType()),
    T.StructField("extention", T.StringType()),
    T.StructField("filing_date", T.DateType()),
    T.StructField("form", T.StringType()),
    T.StructField("name", T.StringType()),
])

# Dimension files: pipe-separated with one header line.
INDUSTRY_SCHEMA = T.StructType([
    T.StructField("sic", T.LongType()), T.StructField("industry_desc", T.StringType())])
FORM_SCHEMA = T.StructType([
    T.StructField("form", T.StringType()), T.StructField("form_desc", T.StringType())])
COMPANY_SCHEMA = T.StructType([
    T.StructField("cik", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("sic", T.LongType()), T.StructField("address", T.StringType()),
    T.StructField("phone", T.StringType()), T.StructField("state_inc", T.StringType())])
FILING_SCHEMA = T.StructType([
    T.StructField("accession", T.StringType()), T.StructField("cik", T.LongType()),
    T.StructField("filing_date", T.StringType()), T.StructField("form", T.StringType())])

# Keys and references of the four dimensions.
DIMENSION_KEYS = {
    "industry": ["sic"],
    "form": ["form"],
    "company": ["cik"],
    "filing": ["accession", "cik"],
}

# Fields of a company profile page, in the order its value cells appear.
PROFILE_FIELDS = ["name", "sic", "state_inc", "address", "phone"]
