"""Jobs over the published requests: ``base_table`` and the reports built on it.

Each ``*_job(spark, tables_dir)`` reads the stored tables of one folder and
returns a lazy DataFrame.  ``*_SQL`` constants state the same result in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingscope.operators import reports
from filingscope.plans.common import (
    BASE_TABLE_SQL,
    LOG_FIRST_DAY,
    LOG_LAST_DAY,
    base_table,
    dimensions,
    filing_complete,
    with_blocks,
)
from filingscope.session import scratch_dir
from filingscope.sinks.tables import stored
from filingscope.sinks.text import base_table_lines, export_lines, filing_complete_lines


def build_base_table_job(spark: SparkSession, tables_dir: str,
                         output_dir: str | None = None) -> DataFrame:
    """Store every successful human request for a known filing, with the
    filing's date and form and the company name.

    Writes the table ``base_table`` by access_date, and the delimited text of
    ``base_table`` and ``filing_complete`` under ``export``, to ``output_dir``
    or else a new folder under the session's shared checkpoint folder.
    """
    out = (output_dir or scratch_dir(spark, "requests")).rstrip("/")
    rows = stored(base_table(spark, tables_dir), f"{out}/base_table", ["access_date"])
    export_lines(base_table_lines(rows), f"{out}/export/base_table")
    export_lines(filing_complete_lines(filing_complete(spark, tables_dir)), f"{out}/export/filing_complete")
    return rows


def top_companies_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_companies(base_table(spark, tables_dir), k)


def top_filings_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_filings(base_table(spark, tables_dir), k)


def top_forms_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return reports.top_forms(base_table(spark, tables_dir), k)


def top_companies_per_day_job(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    return reports.top_companies_per_day(base_table(spark, tables_dir), k)


def requests_per_industry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    dims = dimensions(spark, tables_dir)
    return reports.requests_per_industry(base_table(spark, tables_dir), dims.company, dims.industry)


def requests_per_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    dims = dimensions(spark, tables_dir)
    return reports.requests_per_state(base_table(spark, tables_dir), dims.company)


def unique_clients_per_company_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unique_clients_per_company(base_table(spark, tables_dir))


def requests_per_hour_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.requests_per_hour(base_table(spark, tables_dir))


def filing_age_at_request_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.filing_age_at_request(base_table(spark, tables_dir))


def company_daily_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.company_daily_rank(base_table(spark, tables_dir))


def daily_kpis_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.daily_kpis(base_table(spark, tables_dir))


def form_mix_per_day_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.form_mix_per_day(base_table(spark, tables_dir))


def popular_documents_job(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    return reports.popular_documents(base_table(spark, tables_dir), k)


def new_vs_returning_clients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.new_vs_returning_clients(base_table(spark, tables_dir))


def company_rolling_requests_job(spark: SparkSession, tables_dir: str,
                                 first_day: str = LOG_FIRST_DAY,
                                 last_day: str = LOG_LAST_DAY) -> DataFrame:
    return reports.company_rolling_requests(base_table(spark, tables_dir), first_day, last_day)


def days_to_first_request_job(spark: SparkSession, tables_dir: str,
                              first_day: str = LOG_FIRST_DAY,
                              last_day: str = LOG_LAST_DAY) -> DataFrame:
    return reports.days_to_first_request(
        filing_complete(spark, tables_dir), base_table(spark, tables_dir), first_day, last_day)


# ---------------------------------------------------------------------------
# Reference SQL

BASE_TABLE_ROWS_SQL = with_blocks(BASE_TABLE_SQL, "SELECT * FROM base_table")

TOP_COMPANIES_SQL = with_blocks(BASE_TABLE_SQL, """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, cik) AS INTEGER) AS rank, cik, name, requests
FROM (SELECT cik, any_value(name) AS name, count(*) AS requests FROM base_table GROUP BY cik)
ORDER BY requests DESC, cik LIMIT 10""")

TOP_FILINGS_SQL = with_blocks(BASE_TABLE_SQL, """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, cik, accession) AS INTEGER) AS rank,
       cik, accession, form, filing_date, name, requests
FROM (SELECT cik, accession, any_value(form) AS form, any_value(filing_date) AS filing_date,
             any_value(name) AS name, count(*) AS requests
      FROM base_table GROUP BY cik, accession)
ORDER BY requests DESC, cik, accession LIMIT 10""")

TOP_FORMS_SQL = with_blocks(BASE_TABLE_SQL, """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, form NULLS LAST) AS INTEGER) AS rank,
       form, requests, filings
FROM (SELECT form, count(*) AS requests, count(DISTINCT (cik, accession)) AS filings
      FROM base_table GROUP BY form)
ORDER BY requests DESC, form NULLS LAST LIMIT 10""")

TOP_COMPANIES_PER_DAY_SQL = with_blocks(BASE_TABLE_SQL, """
SELECT access_date, rank, cik, name, requests FROM (
  SELECT access_date, cik, any_value(name) AS name, count(*) AS requests,
         CAST(row_number() OVER (PARTITION BY access_date ORDER BY count(*) DESC, cik) AS INTEGER) AS rank
  FROM base_table GROUP BY access_date, cik)
WHERE rank <= 5""")

REQUESTS_PER_INDUSTRY_SQL = with_blocks(BASE_TABLE_SQL, """
SELECT c.sic, any_value(i.industry_desc) AS industry_desc, count(*) AS requests,
       count(DISTINCT b.cik) AS companies, count(DISTINCT b.ip_address) AS clients
FROM base_table b LEFT JOIN company_kept c ON b.cik = c.cik
LEFT JOIN industry_kept i ON c.sic = i.sic
GROUP BY c.sic""")

REQUESTS_PER_STATE_SQL = with_blocks(BASE_TABLE_SQL, """
SELECT c.state_inc, count(*) AS requests, count(DISTINCT b.cik) AS companies,
       count(DISTINCT b.ip_address) AS clients
FROM base_table b LEFT JOIN company_kept c ON b.cik = c.cik
GROUP BY c.state_inc""")

UNIQUE_CLIENTS_PER_COMPANY_SQL = with_blocks(BASE_TABLE_SQL, """
SELECT cik, any_value(name) AS name, count(DISTINCT ip_address) AS clients,
       count(DISTINCT (ip_address, coalesce(CAST(access_date AS VARCHAR), 'null'))) AS client_days,
       count(*) AS requests
FROM base_table GROUP BY cik""")

REQUESTS_PER_HOUR_SQL = with_blocks(BASE_TABLE_SQL, """
SELECT access_date, CAST(hour(whole_time) AS INTEGER) AS hour, count(*) AS requests,
       count(DISTINCT ip_address) AS clients
FROM base_table GROUP BY access_date, hour(whole_time)""")

FILING_AGE_AT_REQUEST_SQL = with_blocks(BASE_TABLE_SQL, """
SELECT age_band, count(*) AS requests, count(DISTINCT (cik, accession)) AS filings FROM (
  SELECT cik, accession, CASE
      WHEN access_date IS NULL OR filing_date IS NULL THEN 'unknown'
      WHEN access_date - filing_date < 0 THEN 'before_filing'
      WHEN access_date - filing_date = 0 THEN 'same_day'
      WHEN access_date - filing_date <= 7 THEN 'week'
      WHEN access_date - filing_date <= 30 THEN 'month'
      WHEN access_date - filing_date <= 365 THEN 'year'
      ELSE 'older' END AS age_band
  FROM base_table)
GROUP BY age_band""")

COMPANY_DAILY_RANK_SQL = with_blocks(BASE_TABLE_SQL, """
, ranked AS (
  SELECT access_date, cik, count(*) AS requests,
         CAST(row_number() OVER (PARTITION BY access_date ORDER BY count(*) DESC, cik) AS INTEGER) AS rank
  FROM base_table WHERE access_date IS NOT NULL GROUP BY access_date, cik)
SELECT r.access_date, r.cik, r.requests, r.rank, p.rank AS prev_rank
FROM ranked r LEFT JOIN ranked p ON p.cik = r.cik AND p.access_date = r.access_date - 1""")

DAILY_KPIS_SQL = with_blocks(BASE_TABLE_SQL, """
SELECT access_date, count(*) AS requests, count(DISTINCT ip_address) AS clients,
       count(DISTINCT cik) AS companies, count(DISTINCT (cik, accession)) AS filings
FROM base_table GROUP BY access_date""")

FORM_MIX_PER_DAY_SQL = with_blocks(BASE_TABLE_SQL, """
SELECT access_date, form, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY access_date) AS share
FROM base_table GROUP BY access_date, form""")

POPULAR_DOCUMENTS_SQL = with_blocks(BASE_TABLE_SQL, """
SELECT cik, rank, extention, requests FROM (
  SELECT cik, extention, count(*) AS requests,
         CAST(row_number() OVER (PARTITION BY cik ORDER BY count(*) DESC, extention COLLATE "C") AS INTEGER) AS rank
  FROM base_table WHERE extention IS NOT NULL GROUP BY cik, extention)
WHERE rank <= 3""")

NEW_VS_RETURNING_CLIENTS_SQL = with_blocks(BASE_TABLE_SQL, """
, visits AS (SELECT DISTINCT ip_address, access_date FROM base_table WHERE access_date IS NOT NULL),
firsts AS (SELECT ip_address, min(access_date) AS first_day FROM visits GROUP BY ip_address)
SELECT v.access_date, count(*) FILTER (WHERE v.access_date = f.first_day) AS new_clients,
       count(*) FILTER (WHERE v.access_date <> f.first_day) AS returning_clients
FROM visits v JOIN firsts f ON v.ip_address = f.ip_address GROUP BY v.access_date""")

COMPANY_ROLLING_REQUESTS_SQL = with_blocks(BASE_TABLE_SQL, """
, daily AS (SELECT cik, access_date, count(*) AS n FROM base_table
            WHERE access_date IS NOT NULL GROUP BY cik, access_date),
days AS (SELECT CAST(d AS DATE) AS access_date
         FROM range(DATE '2016-01-01', DATE '2016-01-15', INTERVAL 1 DAY) t(d)),
grid AS (SELECT c.cik, d.access_date FROM (SELECT DISTINCT cik FROM daily) c, days d)
SELECT g.cik, g.access_date, coalesce(sum(n) FILTER (WHERE x.access_date = g.access_date), 0) AS requests,
       coalesce(sum(n), 0) AS requests_3d
FROM grid g LEFT JOIN daily x
  ON x.cik = g.cik AND x.access_date BETWEEN g.access_date - 2 AND g.access_date
GROUP BY g.cik, g.access_date""")

DAYS_TO_FIRST_REQUEST_SQL = with_blocks(BASE_TABLE_SQL, """
, filings AS (SELECT cik, accession, filing_date FROM filing_complete
              WHERE filing_date BETWEEN DATE '2016-01-01' AND DATE '2016-01-14')
SELECT f.cik, f.accession, f.filing_date, min(b.access_date) AS first_request_date,
       CAST(min(b.access_date) - f.filing_date AS INTEGER) AS days
FROM filings f LEFT JOIN base_table b
  ON b.cik = f.cik AND b.accession = f.accession AND b.access_date >= f.filing_date
GROUP BY f.cik, f.accession, f.filing_date""")
