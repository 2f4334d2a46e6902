"""Jobs on behaviour over time: sessions and companies looked at together.

``*_SQL`` constants state results that SQL can express.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingscope.operators import graphs
from filingscope.operators.sessions import client_sessions
from filingscope.plans.common import BASE_TABLE_SQL, PROCESSED_LOGS_SQL, base_table, processed_logs, with_blocks


def client_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return client_sessions(processed_logs(spark, tables_dir))


def co_requested_companies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.co_requested_companies(base_table(spark, tables_dir))


def company_coaccess_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graphs.company_coaccess_rank(base_table(spark, tables_dir))


CLIENT_SESSIONS_SQL = with_blocks(PROCESSED_LOGS_SQL, """
, marked AS (
  SELECT *, CASE WHEN lag(whole_time) OVER w IS NULL
                   OR whole_time - lag(whole_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
  FROM processed_logs WHERE whole_time IS NOT NULL
  WINDOW w AS (PARTITION BY ip_address ORDER BY whole_time)),
numbered AS (SELECT *, sum(s) OVER (PARTITION BY ip_address ORDER BY whole_time
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM marked)
SELECT ip_address, min(whole_time) AS session_start, max(whole_time) AS session_end,
       count(*) AS requests,
       count(DISTINCT (cik, accession)) FILTER (WHERE cik IS NOT NULL AND accession IS NOT NULL) AS filings
FROM numbered GROUP BY ip_address, sid""")

CO_REQUESTED_COMPANIES_SQL = with_blocks(BASE_TABLE_SQL, """
, baskets AS (SELECT DISTINCT ip_address, access_date, cik FROM base_table WHERE access_date IS NOT NULL)
SELECT a.cik AS cik_a, b.cik AS cik_b, count(*) AS client_days
FROM baskets a JOIN baskets b
  ON a.ip_address = b.ip_address AND a.access_date = b.access_date AND a.cik < b.cik
GROUP BY a.cik, b.cik HAVING count(*) >= 3""")
