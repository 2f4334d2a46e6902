"""Export jobs: the delimited text handed to the serving store and extracts.

Each job replaces its own export folder, ``output_dir`` or else a new one under
the session's shared checkpoint folder, and returns the lines as a ``line``
column.  ``*_SQL`` constants state the same lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingscope.plans.common import BASE_TABLE_SQL, base_table, filing_complete, with_blocks
from filingscope.session import scratch_dir
from filingscope.sinks.text import base_table_lines, exported, filing_complete_lines


def export_filing_complete_job(spark: SparkSession, tables_dir: str,
                               output_dir: str | None = None) -> DataFrame:
    return exported(filing_complete_lines(filing_complete(spark, tables_dir)),
                    output_dir or scratch_dir(spark, "export-filing-complete"))


def export_base_table_job(spark: SparkSession, tables_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    return exported(base_table_lines(base_table(spark, tables_dir)),
                    output_dir or scratch_dir(spark, "export-base-table"))


def _sql_field(expr: str, kind: str = "text") -> str:
    if kind == "date":
        text = f"strftime({expr}, '%Y-%m-%d')"
    elif kind == "timestamp":
        text = f"strftime({expr}, '%Y-%m-%d %H:%M:%S')"
    else:
        text = f"CAST({expr} AS VARCHAR)"
    return (f"CASE WHEN {text} IS NULL THEN '\\N' WHEN {text} = '' THEN '\"\"' "
            f"WHEN regexp_matches({text}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({text}, '\"', '\"\"') || '\"' ELSE {text} END")


EXPORT_FILING_COMPLETE_SQL = with_blocks(BASE_TABLE_SQL, "SELECT " + " || ',' || ".join([
    _sql_field("cik"), _sql_field("accession"), _sql_field("filing_date", "date"),
    _sql_field("form"), _sql_field("name")]) + " AS line FROM filing_complete")

EXPORT_BASE_TABLE_SQL = with_blocks(BASE_TABLE_SQL, "SELECT " + " || ',' || ".join([
    _sql_field("ip_address"), _sql_field("access_date", "date"),
    _sql_field("whole_time", "timestamp"), _sql_field("cik"), _sql_field("accession"),
    _sql_field("extention"), _sql_field("filing_date", "date"), _sql_field("form"),
    _sql_field("name")]) + " AS line FROM base_table")
