"""Jobs over the log alone: staging, cleaning and traffic reports.

Each ``*_job(spark, tables_dir)`` returns a DataFrame; ``*_SQL``
constants state the same result in SQL over the stored tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingscope.operators import traffic
from filingscope.operators.cleaning import requests_per_client
from filingscope.operators.staging import current_lines
from filingscope.plans.common import (
    BASE_TABLE_SQL,
    LOG_FIRST_DAY,
    LOG_LAST_DAY,
    PROCESSED_LOGS_SQL,
    TYPED_LOG_SQL,
    filing_complete,
    processed_logs,
    sql_whole_time,
    typed_log,
    with_blocks,
)
from filingscope.schemas import LOG_FIELDS, LOG_INT_FIELDS
from filingscope.session import scratch_dir
from filingscope.sinks.tables import stored
from filingscope.sources.tables import read_table


def stage_request_log_job(spark: SparkSession, tables_dir: str,
                          output_dir: str | None = None) -> DataFrame:
    """Store the typed log lines of each file's latest delivery, by access_date.

    Like all jobs that write, it uses ``output_dir`` or else a new folder under
    the session's shared checkpoint folder.
    """
    return stored(typed_log(spark, tables_dir), output_dir or scratch_dir(spark, "request_log"),
                  ["access_date"])


def clean_logs_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store processed_logs: successful human requests with their timestamp, by access_date."""
    return stored(processed_logs(spark, tables_dir), output_dir or scratch_dir(spark, "processed_logs"),
                  ["access_date"])


def requests_per_client_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests_per_client(typed_log(spark, tables_dir))


def high_volume_clients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.high_volume_clients(typed_log(spark, tables_dir))


def traffic_filter_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.traffic_filter_summary(typed_log(spark, tables_dir))


def status_code_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.status_code_summary(typed_log(spark, tables_dir))


def unmatched_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.unmatched_requests(processed_logs(spark, tables_dir),
                                      filing_complete(spark, tables_dir))


def late_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.late_lines(typed_log(spark, tables_dir))


def redelivered_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.redelivered_files(read_table(spark, tables_dir, "request_log"))


def parse_failures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.parse_failures(current_lines(read_table(spark, tables_dir, "request_log")))


def unreadable_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The present values behind ``parse_failures``, with their line_id."""
    return traffic.unreadable_values(current_lines(read_table(spark, tables_dir, "request_log")))


def log_completeness_job(spark: SparkSession, tables_dir: str, first_day: str = LOG_FIRST_DAY,
                         last_day: str = LOG_LAST_DAY) -> DataFrame:
    """Missing files and the longest silence per log server and day."""
    return traffic.log_completeness(typed_log(spark, tables_dir), first_day, last_day)


# ---------------------------------------------------------------------------
# Reference SQL

STAGE_REQUEST_LOG_SQL = with_blocks(TYPED_LOG_SQL, "SELECT * FROM typed_log")

CLEAN_LOGS_SQL = with_blocks(PROCESSED_LOGS_SQL, "SELECT * FROM processed_logs")

REQUESTS_PER_CLIENT_SQL = with_blocks(TYPED_LOG_SQL, """
SELECT ip_address, access_date, count(*) AS requests, count(*) < 50 AS below_limit
FROM typed_log WHERE ip_address IS NOT NULL GROUP BY ip_address, access_date""")

_VALID_TIME = ("CASE WHEN regexp_matches(access_time, "
               "'^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$') THEN access_time END")

HIGH_VOLUME_CLIENTS_SQL = with_blocks(TYPED_LOG_SQL, f"""
SELECT ip_address, access_date, count(*) AS requests,
       count(*) FILTER (WHERE crawler = 1) AS crawler_lines,
       count(*) FILTER (WHERE code >= 400) AS error_lines,
       count(DISTINCT (cik, accession)) FILTER (WHERE cik IS NOT NULL AND accession IS NOT NULL) AS filings,
       min({_VALID_TIME}) AS first_time, max({_VALID_TIME}) AS last_time
FROM typed_log WHERE ip_address IS NOT NULL
GROUP BY ip_address, access_date HAVING count(*) >= 50""")

TRAFFIC_FILTER_SUMMARY_SQL = with_blocks(TYPED_LOG_SQL, """
, counts AS (SELECT ip_address, access_date, count(*) AS n FROM typed_log
             WHERE ip_address IS NOT NULL GROUP BY ip_address, access_date),
ruled AS (
  SELECT t.access_date, CASE
      WHEN t.ip_address IS NULL THEN 'no_address'
      WHEN t.crawler IS NULL OR t.crawler <> 0 THEN 'crawler'
      WHEN t.code IS NULL OR t.code >= 400 THEN 'failed'
      WHEN c.n >= 50 THEN 'volume' ELSE 'kept' END AS rule
  FROM typed_log t LEFT JOIN counts c
    ON t.ip_address = c.ip_address AND t.access_date IS NOT DISTINCT FROM c.access_date)
SELECT access_date, count(*) AS lines,
       count(*) FILTER (WHERE rule = 'no_address') AS no_address,
       count(*) FILTER (WHERE rule = 'crawler') AS crawler,
       count(*) FILTER (WHERE rule = 'failed') AS failed,
       count(*) FILTER (WHERE rule = 'volume') AS volume,
       count(*) FILTER (WHERE rule = 'kept') AS kept
FROM ruled GROUP BY access_date""")

STATUS_CODE_SUMMARY_SQL = with_blocks(TYPED_LOG_SQL, """
SELECT access_date, CASE WHEN code IS NULL THEN 'unreadable'
                         WHEN code BETWEEN 100 AND 599 THEN CAST(code // 100 AS VARCHAR) || 'xx'
                         ELSE 'other' END AS status_class,
       count(*) AS lines, count(DISTINCT ip_address) AS clients
FROM typed_log GROUP BY ALL""")

UNMATCHED_REQUESTS_SQL = with_blocks(BASE_TABLE_SQL, """
SELECT access_date, CASE WHEN accession IS NULL THEN 'no_accession'
                         WHEN cik IS NULL THEN 'no_cik'
                         WHEN accession NOT IN (SELECT accession FROM filing_complete) THEN 'unknown_accession'
                         ELSE 'other_filer' END AS cause,
       count(*) AS requests, count(DISTINCT ip_address) AS clients
FROM processed_logs p
WHERE NOT EXISTS (SELECT 1 FROM filing_complete f WHERE f.cik = p.cik AND f.accession = p.accession)
GROUP BY ALL""")

LATE_LINES_SQL = with_blocks(TYPED_LOG_SQL, """
, dated AS (SELECT *, CAST(strptime(regexp_extract(file_name, 'log([0-9]{8})', 1), '%Y%m%d') AS DATE) AS file_day
            FROM typed_log)
SELECT file_name, file_day, count(*) AS lines,
       count(*) FILTER (WHERE access_date < file_day) AS late_lines,
       CAST(max(file_day - access_date) FILTER (WHERE access_date < file_day) AS INTEGER) AS days_late_max,
       count(*) FILTER (WHERE access_date > file_day) AS future_lines,
       count(*) FILTER (WHERE access_date IS NULL) AS unreadable_dates
FROM dated GROUP BY file_name, file_day""")

_FIELDS = ", ".join(LOG_FIELDS)

REDELIVERED_FILES_SQL = f"""
WITH deliveries AS (SELECT file_name, loaded_at, count(*) AS n FROM request_log GROUP BY ALL),
files AS (SELECT file_name, CAST(count(*) AS INTEGER) AS deliveries, min(loaded_at) AS first_loaded_at,
                 max(loaded_at) AS last_loaded_at, arg_max(n, loaded_at) AS last_lines
          FROM deliveries GROUP BY file_name HAVING count(*) >= 2),
first_lines AS (SELECT r.file_name, {", ".join("r." + f for f in LOG_FIELDS)} FROM request_log r
                JOIN files f ON r.file_name = f.file_name AND r.loaded_at = f.first_loaded_at),
last_lines AS (SELECT r.file_name, {", ".join("r." + f for f in LOG_FIELDS)} FROM request_log r
               JOIN files f ON r.file_name = f.file_name AND r.loaded_at = f.last_loaded_at),
diff AS (SELECT file_name FROM (
           (SELECT * FROM first_lines EXCEPT ALL SELECT * FROM last_lines)
           UNION ALL
           (SELECT * FROM last_lines EXCEPT ALL SELECT * FROM first_lines)))
SELECT file_name, deliveries, first_loaded_at, last_loaded_at, last_lines,
       file_name NOT IN (SELECT file_name FROM diff) AS same_content
FROM files"""


def _sql_reading(name: str) -> tuple[str, str]:
    text = f"nullif(rtrim({name}), '')"
    if name in LOG_INT_FIELDS:
        kind = "BIGINT" if LOG_INT_FIELDS[name] == "bigint" else "INTEGER"
        readable = (f"TRY_CAST(regexp_extract({text}, '^([+-]?[0-9]+)', 1) AS {kind}) IS NOT NULL "
                    f"AND regexp_matches({text}, '^[+-]?[0-9]+(\\.[0-9]+)?$')")
    elif name == "access_date":
        readable = (f"regexp_matches({text}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
                    f"AND TRY_CAST({text} AS DATE) IS NOT NULL")
    else:
        readable = f"regexp_matches({text}, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')"
    return f"{text} IS NOT NULL", f"coalesce({readable}, false)"


PARSE_FAILURES_SQL = with_blocks(TYPED_LOG_SQL, " UNION ALL ".join(
    f"SELECT '{n}' AS field_name, count(*) FILTER (WHERE {p}) AS present, "
    f"count(*) FILTER (WHERE {p} AND NOT {r}) AS unreadable FROM current_lines"
    for n in traffic.PARSED_FIELDS for p, r in [_sql_reading(n)]))


LOG_COMPLETENESS_SQL = with_blocks(TYPED_LOG_SQL, f"""
, lines AS (
  SELECT regexp_extract(file_name, '_(\\w+)\\.csv$', 1) AS server,
         CAST(strptime(regexp_extract(file_name, '^log([0-9]+)', 1), '%Y%m%d') AS DATE) AS file_day,
         access_date AS log_day, {sql_whole_time("access_date", "access_time")} AS time
  FROM typed_log WHERE regexp_matches(file_name, '^log[0-9]{{8}}_\\w+\\.csv$')),
grid AS (SELECT server, CAST(day AS DATE) AS log_day FROM (SELECT DISTINCT server FROM lines),
         range(TIMESTAMP '2016-01-01', TIMESTAMP '2016-01-15', INTERVAL 1 DAY) t(day)),
moments AS (
  SELECT server, log_day, time FROM lines WHERE time IS NOT NULL
  UNION ALL SELECT server, log_day, CAST(log_day AS TIMESTAMP) FROM grid
  UNION ALL SELECT server, log_day, CAST(log_day AS TIMESTAMP) + INTERVAL 1 DAY FROM grid),
silences AS (
  SELECT server, log_day, time,
         date_diff('second', time, lead(time) OVER (PARTITION BY server, log_day ORDER BY time)) AS seconds FROM moments),
longest AS (
  SELECT * FROM silences WHERE seconds IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY server, log_day ORDER BY seconds DESC, time) = 1)
SELECT g.server, g.log_day,
       EXISTS (SELECT 1 FROM lines l WHERE l.server = g.server AND l.file_day = g.log_day) AS delivered,
       (SELECT count(*) FROM lines l WHERE l.server = g.server AND l.log_day = g.log_day) AS lines,
       s.time AS silence_start, s.seconds AS silence_seconds
FROM grid g JOIN longest s ON g.server = s.server AND g.log_day = s.log_day""")
