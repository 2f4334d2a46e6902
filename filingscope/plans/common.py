"""Shared building blocks of the jobs over a folder of stored tables.

Each function returns a lazy DataFrame; the jobs compose them into one plan so
Catalyst can prune columns down to the Parquet scans and push filters.

The ``*_SQL`` constants state the same building blocks in SQL over the stored
tables (registered as views under their own names).  They are the reference
the tests compare the Spark jobs with; each job module appends its own final
``SELECT`` to ``WITH`` + these blocks.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from filingscope.operators.cleaning import clean_logs
from filingscope.operators.dimensions import LoadedDimensions, load_dimensions
from filingscope.operators.enrichment import (
    BROADCAST_FILINGS_LIMIT,
    enrich_filings,
    enrich_requests,
)
from filingscope.operators.staging import stage_request_log
from filingscope.schemas import LOG_FIELDS, LOG_INT_FIELDS
from filingscope.session import checkpoint_dir
from filingscope.sources.tables import read_table, spread

LOG_FIRST_DAY = "2016-01-01"
LOG_LAST_DAY = "2016-01-14"


_PLANS: dict[tuple, object] = {}


def _reused(kind: str, spark: SparkSession, tables_dir: str, tables: tuple[str, ...], build):
    """Build a plan once per session and set of table versions.

    Plans are lazy and immutable, so jobs over the same tables can share them;
    this saves rebuilding (and re-analysing) the same plan for every report.
    """
    stamps = tuple(id(read_table(spark, tables_dir, t)) for t in tables)
    key = (kind, spark.sparkContext.applicationId, tables_dir, stamps)
    if key not in _PLANS:
        _PLANS[key] = build()
    return _PLANS[key]


LOG_TABLES = ("request_log",)
DIMENSION_TABLES = ("industry", "form", "company", "filing")


def typed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current log lines, typed (the staged log table)."""
    return _reused("typed_log", spark, tables_dir, LOG_TABLES,
                   lambda: stage_request_log(spread(read_table(spark, tables_dir, "request_log"))))


def dimensions(spark: SparkSession, tables_dir: str) -> LoadedDimensions:
    """The four dimensions after key and reference checks.

    The kept tables are checkpointed once per session (they are small next to
    the log and nearly every job joins them), so later plans scan them instead
    of repeating the load; the rejected lines stay a lazy plan.
    """
    def build() -> LoadedDimensions:
        dims = load_dimensions(*(read_table(spark, tables_dir, t) for t in DIMENSION_TABLES))
        checkpoint_dir(spark)
        kept = {name: getattr(dims, name).checkpoint(eager=True)
                for name in ("industry", "form", "company", "filing")}
        return replace(dims, **kept)
    return _reused("dimensions", spark, tables_dir, DIMENSION_TABLES, build)


def processed_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful human requests with their timestamp."""
    return _reused("processed_logs", spark, tables_dir, LOG_TABLES,
                   lambda: clean_logs(typed_log(spark, tables_dir)))


def filing_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept filings with their company's name (checkpointed once per session)."""
    def build():
        dims = dimensions(spark, tables_dir)
        return enrich_filings(dims.filing, dims.company).checkpoint(eager=True)
    return _reused("filing_complete", spark, tables_dir, DIMENSION_TABLES, build)


def filings_fit_broadcast(spark: SparkSession, tables_dir: str) -> bool:
    """Whether filing_complete is small enough to broadcast (its row count is checked)."""
    return _reused("filings_fit_broadcast", spark, tables_dir, DIMENSION_TABLES,
                   lambda: filing_complete(spark, tables_dir).count() <= BROADCAST_FILINGS_LIMIT)


def base_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful human requests for known filings, with filing and company details."""
    return _reused("base_table", spark, tables_dir, LOG_TABLES + DIMENSION_TABLES,
                   lambda: enrich_requests(processed_logs(spark, tables_dir),
                                           filing_complete(spark, tables_dir),
                                           broadcast_filings=filings_fit_broadcast(spark, tables_dir)))


def base_table_with_line_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """base_table plus the ``line_id`` of the log line behind each row."""
    keep = ("line_id",)
    return enrich_requests(clean_logs(typed_log(spark, tables_dir), keep=keep),
                           filing_complete(spark, tables_dir), keep=keep,
                           broadcast_filings=filings_fit_broadcast(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the same building blocks.

def _sql_text(col: str) -> str:
    return f"nullif(rtrim({col}), '')"


def _sql_int(expr: str, type_name: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, '^[+-]?[0-9]+(\\.[0-9]+)?$') THEN "
            f"TRY_CAST(regexp_extract({expr}, '^([+-]?[0-9]+)', 1) AS {type_name}) END")


def sql_date(expr: str) -> str:
    return (f"CASE WHEN regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
            f"THEN TRY_CAST({expr} AS DATE) END")


def sql_whole_time(date: str, time: str) -> str:
    return (f"CASE WHEN regexp_matches({time}, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$') "
            f"THEN CAST(strftime({date}, '%Y-%m-%d') || ' ' || {time} AS TIMESTAMP) END")


def _typed_field(name: str) -> str:
    text = _sql_text(name)
    if name in LOG_INT_FIELDS:
        kind = "BIGINT" if LOG_INT_FIELDS[name] == "bigint" else "INTEGER"
        return f"{_sql_int(text, kind)} AS {name}"
    if name == "access_date":
        return f"{sql_date(text)} AS {name}"
    return f"{text} AS {name}"


# Current deliveries, typed.
TYPED_LOG_SQL = f"""
current_lines AS (
  SELECT r.* FROM request_log r
  JOIN (SELECT file_name, max(loaded_at) AS loaded_at FROM request_log GROUP BY file_name) m
    ON r.file_name = m.file_name AND r.loaded_at = m.loaded_at
),
typed_log AS (
  SELECT line_id, file_name, {", ".join(_typed_field(f) for f in LOG_FIELDS)}
  FROM current_lines
)"""

# Successful human requests.
PROCESSED_LOGS_SQL = TYPED_LOG_SQL + f""",
client_days AS (
  SELECT ip_address, access_date, count(*) AS n FROM typed_log
  WHERE ip_address IS NOT NULL GROUP BY ip_address, access_date
),
processed_logs AS (
  SELECT t.ip_address, t.access_date, t.access_time,
         {sql_whole_time("t.access_date", "t.access_time")} AS whole_time,
         t.cik, t.accession, t.extention
  FROM typed_log t JOIN client_days c
    ON t.ip_address = c.ip_address AND t.access_date IS NOT DISTINCT FROM c.access_date
  WHERE t.crawler = 0 AND t.code < 400 AND c.n < 50
)"""

# Kept dimension lines, parents first.
DIMENSIONS_SQL = f"""
industry_kept AS (
  SELECT sic, rtrim(industry_desc) AS industry_desc, line_no FROM industry
  WHERE sic IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sic ORDER BY line_no) = 1
),
form_kept AS (
  SELECT rtrim(form) AS form, rtrim(form_desc) AS form_desc, line_no FROM form
  WHERE form IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rtrim(form) ORDER BY line_no) = 1
),
company_kept AS (
  SELECT cik, rtrim(name) AS name, sic, rtrim(address) AS address, rtrim(phone) AS phone,
         rtrim(state_inc) AS state_inc, line_no
  FROM company
  WHERE cik IS NOT NULL AND (sic IS NULL OR sic IN (SELECT sic FROM industry_kept))
  QUALIFY row_number() OVER (PARTITION BY cik ORDER BY line_no) = 1
),
filing_kept AS (
  SELECT rtrim(accession) AS accession, cik, {sql_date("rtrim(filing_date)")} AS filing_date,
         rtrim(form) AS form, line_no
  FROM filing
  WHERE accession IS NOT NULL AND cik IS NOT NULL
    AND cik IN (SELECT cik FROM company_kept)
    AND (form IS NULL OR rtrim(form) IN (SELECT form FROM form_kept))
  QUALIFY row_number() OVER (PARTITION BY rtrim(accession), cik ORDER BY line_no) = 1
),
filing_complete AS (
  SELECT f.cik, f.accession, f.filing_date, f.form, c.name
  FROM filing_kept f JOIN company_kept c ON f.cik = c.cik
)"""

# The published request table.
BASE_TABLE_SQL = PROCESSED_LOGS_SQL + "," + DIMENSIONS_SQL + """,
base_table AS (
  SELECT p.ip_address, p.access_date, p.whole_time, p.cik, p.accession, p.extention,
         f.filing_date, f.form, f.name
  FROM processed_logs p JOIN filing_complete f
    ON p.cik = f.cik AND p.accession = f.accession
)"""


def with_blocks(blocks: str, select: str) -> str:
    """A complete statement: ``WITH`` the given blocks, then ``select``."""
    return f"WITH {blocks.strip()}\n{select.strip()}"
