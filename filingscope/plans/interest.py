"""Jobs on how people's interest moves between forms, companies and days.

``*_SQL`` constants state the same results in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingscope.operators import interest
from filingscope.plans.common import (
    BASE_TABLE_SQL,
    LOG_FIRST_DAY,
    LOG_LAST_DAY,
    PROCESSED_LOGS_SQL,
    base_table,
    dimensions,
    filing_complete,
    processed_logs,
    with_blocks,
)
from filingscope.session import scratch_dir
from filingscope.sinks.tables import stored


def form_transitions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interest.form_transitions(base_table(spark, tables_dir))


def filing_reach_job(spark: SparkSession, tables_dir: str, first_day: str = LOG_FIRST_DAY,
                     last_day: str = LOG_LAST_DAY) -> DataFrame:
    return interest.filing_reach(filing_complete(spark, tables_dir), base_table(spark, tables_dir), first_day, last_day)


def client_return_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interest.client_return_gaps(processed_logs(spark, tables_dir))


def company_movers_job(spark: SparkSession, tables_dir: str, first_day: str = "2016-01-08",
                       last_day: str = LOG_LAST_DAY) -> DataFrame:
    """The first day is the first one with seven log days before it."""
    return interest.company_movers(base_table(spark, tables_dir), first_day, last_day)


def index_vs_document_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interest.index_vs_document_share(base_table(spark, tables_dir))


def superseded_reads_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interest.superseded_reads(base_table(spark, tables_dir), filing_complete(spark, tables_dir))


def interest_around_filings_job(spark: SparkSession, tables_dir: str, first_day: str = "2016-01-04",
                                last_day: str = "2016-01-11") -> DataFrame:
    """Filings of the days that have three log days on either side."""
    return interest.interest_around_filings(filing_complete(spark, tables_dir), base_table(spark, tables_dir),
                                            first_day, last_day)


def recover_requests_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the recovered requests, apart from base_table, in ``output_dir`` or a new shared folder."""
    rows = interest.recover_requests(processed_logs(spark, tables_dir), filing_complete(spark, tables_dir))
    return stored(rows, output_dir or scratch_dir(spark, "recovered"))


def interest_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return interest.interest_cube(base_table(spark, tables_dir), dimensions(spark, tables_dir).company)


# ---------------------------------------------------------------------------
# Reference SQL

FORM_TRANSITIONS_SQL = with_blocks(BASE_TABLE_SQL, """
, ordered AS (
  SELECT ip_address, whole_time, cik, accession, form AS next_form, lag(form) OVER w AS form,
         lag(cik) OVER w AS last_cik, lag(accession) OVER w AS last_accession, lag(whole_time) OVER w AS last_time
  FROM base_table WHERE whole_time IS NOT NULL
  WINDOW w AS (PARTITION BY ip_address ORDER BY whole_time, cik, accession)),
steps AS (
  SELECT * FROM ordered WHERE (cik, accession) <> (last_cik, last_accession)
    AND last_time IS NOT NULL AND whole_time <= last_time + INTERVAL 30 MINUTE)
SELECT form, next_form, count(*) AS steps, count(DISTINCT ip_address) AS clients,
       count(*) / sum(count(*)) OVER (PARTITION BY form) AS share
FROM steps GROUP BY form, next_form""")

FILING_REACH_SQL = with_blocks(BASE_TABLE_SQL, """
, days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2016-01-01', DATE '2016-01-15', INTERVAL 1 DAY) t(d)),
seen AS (
  SELECT f.cik, f.accession, f.form, f.filing_date, CAST(count(*) AS INTEGER) AS days_seen
  FROM filing_complete f JOIN days ON day BETWEEN f.filing_date AND f.filing_date + 6 GROUP BY ALL)
SELECT s.cik, s.accession, s.form, s.filing_date, s.days_seen,
       (SELECT count(DISTINCT ip_address) FROM base_table b JOIN days ON b.access_date = day
        WHERE b.cik = s.cik AND b.accession = s.accession AND day BETWEEN s.filing_date AND s.filing_date + 6) AS clients
FROM seen s""")

CLIENT_RETURN_GAPS_SQL = with_blocks(PROCESSED_LOGS_SQL, """
, visits AS (SELECT DISTINCT ip_address, access_date FROM processed_logs WHERE access_date IS NOT NULL),
gaps AS (SELECT ip_address, CAST(access_date - lag(access_date) OVER (PARTITION BY ip_address ORDER BY access_date)
                                 AS INTEGER) AS gap FROM visits)
SELECT ip_address, count(*) AS visits, min(gap) AS min_gap, median(gap) AS median_gap, avg(gap) AS mean_gap,
       max(gap) AS max_gap
FROM gaps GROUP BY ip_address""")

COMPANY_MOVERS_SQL = with_blocks(BASE_TABLE_SQL, """
, days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2016-01-08', DATE '2016-01-15', INTERVAL 1 DAY) t(d)),
counts AS (
  SELECT day AS access_date, cik, any_value(name) AS name, count(*) FILTER (WHERE access_date = day) AS requests,
         count(*) FILTER (WHERE access_date < day) AS before
  FROM base_table JOIN days ON access_date BETWEEN day - 7 AND day GROUP BY day, cik)
SELECT access_date, cik, name, requests, before / 7 AS trailing_avg, (7 * requests - before) / 7 AS change,
       CAST(row_number() OVER (PARTITION BY access_date ORDER BY abs(7 * requests - before) DESC, cik) AS INTEGER) AS rank
FROM counts""")

INDEX_VS_DOCUMENT_SHARE_SQL = with_blocks(BASE_TABLE_SQL, """
SELECT access_date, cik, count(*) AS requests, count(*) FILTER (WHERE extention ILIKE '-index%') AS index_requests,
       count(*) FILTER (WHERE extention NOT ILIKE '-index%') AS document_requests,
       avg(CASE WHEN extention ILIKE '-index%' THEN 1.0 WHEN extention IS NOT NULL THEN 0.0 END) AS index_share
FROM base_table GROUP BY access_date, cik""")

SUPERSEDED_READS_SQL = with_blocks(BASE_TABLE_SQL, """
, judged AS (
  SELECT b.form, EXISTS (SELECT 1 FROM filing_complete f WHERE f.cik = b.cik AND f.form = b.form
                           AND f.filing_date > b.filing_date AND f.filing_date <= b.access_date) AS old
  FROM base_table b WHERE b.form IS NOT NULL AND b.access_date >= b.filing_date)
SELECT form, count(*) FILTER (WHERE NOT old) AS current_requests, count(*) FILTER (WHERE old) AS superseded_requests,
       count(*) FILTER (WHERE old) / count(*) AS superseded_share
FROM judged GROUP BY form""")

INTEREST_AROUND_FILINGS_SQL = with_blocks(BASE_TABLE_SQL, """
, filings AS (SELECT * FROM filing_complete WHERE filing_date BETWEEN DATE '2016-01-04' AND DATE '2016-01-11'),
each AS (
  SELECT f.form, CAST(o AS INTEGER) AS day_offset, (
    SELECT count(*) FROM base_table b WHERE b.cik = f.cik AND b.access_date = f.filing_date + CAST(o AS INTEGER)) AS n
  FROM filings f, range(-3, 4) t(o))
SELECT form, day_offset, count(*) AS filings, CAST(sum(n) AS BIGINT) AS requests, sum(n) / count(*) AS mean_requests
FROM each GROUP BY form, day_offset""")

RECOVER_REQUESTS_SQL = with_blocks(BASE_TABLE_SQL, """
SELECT p.ip_address, p.access_date, p.whole_time, f.cik, p.accession, p.extention, f.filing_date, f.form, f.name,
       p.cik AS requested_cik
FROM processed_logs p JOIN filing_complete f ON p.accession = f.accession AND p.cik IS DISTINCT FROM f.cik
WHERE (SELECT count(*) FROM filing_complete g WHERE g.accession = f.accession) = 1""")

INTEREST_CUBE_SQL = with_blocks(BASE_TABLE_SQL, """
SELECT grouping(b.access_date) = 0 AS by_date, grouping(c.sic) = 0 AS by_sic, grouping(b.form) = 0 AS by_form,
       b.access_date, c.sic, b.form, count(*) AS requests, count(DISTINCT b.ip_address) AS clients,
       count(DISTINCT b.cik) AS companies, count(DISTINCT (b.cik, b.accession)) AS filings
FROM base_table b LEFT JOIN company_kept c ON b.cik = c.cik GROUP BY CUBE (b.access_date, c.sic, b.form)""")
