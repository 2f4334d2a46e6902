"""Jobs over stored profile pages and the key list.

``*_SQL`` constants state results that SQL can express.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingscope.operators import profiles
from filingscope.plans.common import dimensions
from filingscope.session import scratch_dir
from filingscope.sinks.snapshots import commit_tables
from filingscope.sinks.tables import stored
from filingscope.sinks.text import export_lines, exported, profile_lines
from filingscope.sources.tables import read_table


def extract_class_text_job(spark: SparkSession, tables_dir: str,
                           css_class: str = "c1") -> DataFrame:
    """Text of every element with ``css_class`` in each fetched page."""
    return profiles.extract_class_text(read_table(spark, tables_dir, "profile_page"), css_class)


def build_company_profiles_job(spark: SparkSession, tables_dir: str,
                               output_dir: str | None = None) -> DataFrame:
    """Named profile fields per fetched page, also written as headerless
    pipe-separated lines to ``output_dir`` or else a new shared folder."""
    result = _company_profiles(spark, tables_dir)
    export_lines(profile_lines(result), output_dir or scratch_dir(spark, "profiles"))
    return result


def _company_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.build_company_profiles(read_table(spark, tables_dir, "profile_page"))


def export_company_profiles_job(spark: SparkSession, tables_dir: str,
                                output_dir: str | None = None) -> DataFrame:
    """Write and return the pipe-separated lines the company file is loaded from."""
    return exported(profile_lines(_company_profiles(spark, tables_dir)),
                    output_dir or scratch_dir(spark, "export-profiles"))


def profile_urls_job(spark: SparkSession, tables_dir: str,
                     template: str = profiles.PROFILE_URL_TEMPLATE) -> DataFrame:
    return profiles.profile_urls(read_table(spark, tables_dir, "scrape_key"), template)


def profiles_to_fetch_job(spark: SparkSession, tables_dir: str,
                          template: str = profiles.PROFILE_URL_TEMPLATE) -> DataFrame:
    return profiles.profiles_to_fetch(read_table(spark, tables_dir, "scrape_key"),
                                      read_table(spark, tables_dir, "profile_page"), template)


def upsert_company_profiles_job(spark: SparkSession, tables_dir: str,
                                output_dir: str | None = None) -> DataFrame:
    """Commit the company table with each company's newest profile merged in, as
    the next version in ``output_dir`` or else in a new shared folder."""
    dims = dimensions(spark, tables_dir)
    merged = profiles.upsert_company_profiles(
        dims.company, _company_profiles(spark, tables_dir), dims.industry)
    return commit_tables(spark, output_dir or scratch_dir(spark, "company"), company=merged)["company"]


def company_history_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store every version of each company's details, from the loaded row to the newest profile."""
    return stored(profiles.company_history(dimensions(spark, tables_dir).company, _company_profiles(spark, tables_dir)),
                  output_dir or scratch_dir(spark, "company-history"))


PROFILE_URLS_SQL = """
SELECT CAST(regexp_extract(trim(cik), '^([0-9]+)', 1) AS BIGINT) AS cik,
       'https://registry.example.test/company/detail?cik='
         || CAST(CAST(regexp_extract(trim(cik), '^([0-9]+)', 1) AS BIGINT) AS VARCHAR) || '&view=full' AS url
FROM scrape_key WHERE regexp_matches(trim(cik), '^[0-9]+(\\.[0-9]+)?$')"""


PROFILES_TO_FETCH_SQL = f"""
WITH listed AS (SELECT DISTINCT cik, url FROM ({PROFILE_URLS_SQL})),
tried AS (SELECT cik, count(*) AS attempts, arg_max(status, fetched_at) AS last_status,
                 count(*) FILTER (WHERE status < 400 AND html IS NOT NULL) AS fetched FROM profile_page GROUP BY cik)
SELECT l.cik, l.url, coalesce(t.attempts, 0) AS attempts, t.last_status
FROM listed l LEFT JOIN tried t ON l.cik = t.cik WHERE coalesce(t.fetched, 0) = 0"""
