"""Jobs over the dimension files: load, integrity cascades, filers and extracts.

Each ``*_job(spark, tables_dir)`` returns a lazy DataFrame unless it must
write; ``*_SQL`` constants state the same result in SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingscope.functions import fixed_width
from filingscope.operators import graphs, reports
from filingscope.operators.dimensions import load_dimensions, load_outcomes, repair_filing_lines
from filingscope.operators.integrity import cascade_delete, cascade_update
from filingscope.plans.common import DIMENSIONS_SQL, dimensions, filing_complete, sql_date, with_blocks
from filingscope.session import scratch_dir
from filingscope.sinks.snapshots import commit_tables
from filingscope.sinks.tables import stored
from filingscope.sinks.text import export_delimited, export_extract
from filingscope.sources.delimited import read_extract
from filingscope.sources.tables import read_table


def load_dimensions_job(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """Kept and rejected line counts per dimension table.

    Commits the four kept tables and the rejected lines (table_name, line_no,
    reason) together (see ``sinks.snapshots``).  Like all jobs here that write,
    it uses ``output_dir`` or else a new folder under the shared checkpoint folder.
    """
    dims = dimensions(spark, tables_dir)
    commit_tables(spark, output_dir or scratch_dir(spark, "dimensions"), industry=dims.industry, form=dims.form,
                  company=dims.company, filing=dims.filing, rejects=dims.rejects)
    return load_outcomes(dims)


def loaded_company_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions(spark, tables_dir).company


def loaded_filing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions(spark, tables_dir).filing.select(
        "accession", "cik", "filing_date", "form", "line_no")


def dimension_rejects_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimensions(spark, tables_dir).rejects


def repair_filings_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Load the filing lines after putting misspelt forms and dates right, and store them."""
    dims = dimensions(spark, tables_dir)
    lines = repair_filing_lines(read_table(spark, tables_dir, "filing"), dims.form)
    loaded = load_dimensions(dims.industry, dims.form, dims.company, lines).filing
    return stored(loaded.select("accession", "cik", "filing_date", "form", "line_no", "form_repaired", "date_repaired"),
                  output_dir or scratch_dir(spark, "repaired-filings"))


def build_filing_complete_job(spark: SparkSession, tables_dir: str,
                              output_dir: str | None = None) -> DataFrame:
    """Store the kept filings with their company's name."""
    return stored(filing_complete(spark, tables_dir), output_dir or scratch_dir(spark, "filing-complete"))


def cascade_delete_industry_job(spark: SparkSession, tables_dir: str,
                                below_sic: int = 2000,
                                output_dir: str | None = None) -> DataFrame:
    """Delete the kept industries with sic below ``below_sic``, their companies
    and those companies' filings; count what remains and what went.

    Commits the three tables after the delete together.
    """
    dims = dimensions(spark, tables_dir)
    doomed = dims.industry.where(F.col("sic") < below_sic).select("sic")
    industry_left, industry_gone, company_left, company_gone = cascade_delete(
        dims.industry, dims.company, "sic", doomed)
    _, _, filing_left, filing_gone = cascade_delete(
        dims.company, dims.filing, "cik", company_gone.select("cik"))
    left = commit_tables(spark, output_dir or scratch_dir(spark, "after-delete"),
                         industry=industry_left, company=company_left, filing=filing_left)

    def counts(name, left, gone):
        return (left.select(F.lit(1).alias("__left"), F.lit(0).alias("__gone"))
                .unionByName(gone.select(F.lit(0).alias("__left"), F.lit(1).alias("__gone")))
                .agg(F.sum("__left").alias("remaining"), F.sum("__gone").alias("deleted"))
                .select(F.lit(name).alias("table_name"),
                        F.coalesce("remaining", F.lit(0)).cast("bigint").alias("remaining"),
                        F.coalesce("deleted", F.lit(0)).cast("bigint").alias("deleted")))

    return (counts("industry", left["industry"], industry_gone)
            .unionByName(counts("company", left["company"], company_gone))
            .unionByName(counts("filing", left["filing"], filing_gone)))


def cascade_update_sic_job(spark: SparkSession, tables_dir: str, below_sic: int = 2000,
                           offset: int = 10000, output_dir: str | None = None) -> DataFrame:
    """Renumber kept industries with sic below ``below_sic`` to sic + ``offset``
    and carry the change to their companies.  Returns (cik, sic) per company.

    Commits the updated industry and company tables together, so no company is
    ever left with the code of an industry that no longer exists.
    """
    dims = dimensions(spark, tables_dir)
    mapping = dims.industry.where(F.col("sic") < below_sic).select(
        F.col("sic").alias("old"), (F.col("sic") + offset).alias("new"))
    industry, company = cascade_update(dims.industry, dims.company, "sic", mapping)
    updated = commit_tables(spark, output_dir or scratch_dir(spark, "after-update"), industry=industry, company=company)
    return updated["company"].select("cik", "sic")


def co_filer_accessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.co_filer_accessions(dimensions(spark, tables_dir).filing)


def filing_counts_per_company_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.filing_counts_per_company(dimensions(spark, tables_dir).filing)


def co_filer_groups_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    dims = dimensions(spark, tables_dir)
    return graphs.co_filer_groups(dims.company, dims.filing)


def create_tables_job(spark: SparkSession, tables_dir: str, database: str | None = None,
                      location: str | None = None) -> DataFrame:
    """Declare the database and its typed tables (each only when absent), then
    replace their contents by the typed log, the kept dimensions and the derived tables.

    Returns each declared table with its row count.  Without ``database`` and
    ``location``, a new database is declared under the shared checkpoint folder.
    """
    import uuid

    from filingscope.plans.common import base_table, processed_logs, typed_log
    from filingscope.sinks.tables import overwrite_table, create_tables

    database = database or f"filingscope_{uuid.uuid4().hex[:8]}"
    location = location or scratch_dir(spark, database)
    declared = create_tables(spark, database, location)
    dims = dimensions(spark, tables_dir)
    loads = {
        "request_log": typed_log(spark, tables_dir),
        "company_extract": extract_company(dims.company),
        "filing_extract": dims.filing.select("accession", "cik", "filing_date", "form"),
        "processed_logs": processed_logs(spark, tables_dir),
        "industry": dims.industry, "form": dims.form, "company": dims.company,
        "filing": dims.filing, "filing_complete": filing_complete(spark, tables_dir),
        "base_table": base_table(spark, tables_dir),
    }
    for name, rows in loads.items():
        columns = spark.table(f"{database}.{name}").columns
        overwrite_table(rows.select(*columns), f"{database}.{name}")
    counts = None
    for row in declared.collect():
        part = spark.table(f"{database}.{row['table_name']}").agg(
            F.count(F.lit(1)).alias("rows")).select(
            F.lit(database).alias("database"), F.lit(row["table_name"]).alias("table_name"),
            "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def extract_company(company: DataFrame, width: int = 40) -> DataFrame:
    """The company extract the daily job reads: key and name cut to ``width``
    characters (not bytes), trailing spaces dropped; NULL stays NULL."""
    return company.select("cik", fixed_width("name", width).alias("name"))


def extract_company_job(spark: SparkSession, tables_dir: str,
                        output_dir: str | None = None) -> DataFrame:
    """The company extract, also written as headerless comma-separated text."""
    extract = extract_company(dimensions(spark, tables_dir).company)
    export_delimited(extract, output_dir or scratch_dir(spark, "company-extract"))
    return extract


FILING_EXTRACT_SCHEMA = T.StructType([
    T.StructField("accession", T.StringType()), T.StructField("cik", T.LongType()),
    T.StructField("filing_date", T.DateType()), T.StructField("form", T.StringType())])


def extract_filing_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None,
                       quoted: bool = True) -> DataFrame:
    """Write the kept filings as headerless comma-separated text, the form in which
    other systems take them, and return the typed rows read back from it."""
    path = output_dir or scratch_dir(spark, "filing-extract")
    export_extract(dimensions(spark, tables_dir).filing.select(*FILING_EXTRACT_SCHEMA.names), path, quoted)
    return read_extract(spark, path, FILING_EXTRACT_SCHEMA, quoted)


# ---------------------------------------------------------------------------
# Reference SQL

LOAD_DIMENSIONS_SQL = with_blocks(DIMENSIONS_SQL, """
, totals AS (
  SELECT 'industry' AS table_name, (SELECT count(*) FROM industry) AS n, (SELECT count(*) FROM industry_kept) AS k
  UNION ALL SELECT 'form', (SELECT count(*) FROM form), (SELECT count(*) FROM form_kept)
  UNION ALL SELECT 'company', (SELECT count(*) FROM company), (SELECT count(*) FROM company_kept)
  UNION ALL SELECT 'filing', (SELECT count(*) FROM filing), (SELECT count(*) FROM filing_kept))
SELECT table_name, 'kept' AS outcome, k AS lines FROM totals
UNION ALL SELECT table_name, 'rejected', n - k FROM totals""")

LOADED_COMPANY_SQL = with_blocks(DIMENSIONS_SQL, "SELECT * FROM company_kept")

LOADED_FILING_SQL = with_blocks(DIMENSIONS_SQL, "SELECT * FROM filing_kept")

DIMENSION_REJECTS_SQL = with_blocks(DIMENSIONS_SQL, """
SELECT 'industry' AS table_name, line_no,
       CASE WHEN sic IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS reason
FROM industry WHERE line_no NOT IN (SELECT line_no FROM industry_kept)
UNION ALL
SELECT 'form', line_no, CASE WHEN form IS NULL THEN 'null_key' ELSE 'duplicate_key' END
FROM form WHERE line_no NOT IN (SELECT line_no FROM form_kept)
UNION ALL
SELECT 'company', line_no, CASE WHEN cik IS NULL THEN 'null_key'
                               WHEN sic IS NOT NULL AND sic NOT IN (SELECT sic FROM industry_kept) THEN 'missing_parent'
                               ELSE 'duplicate_key' END
FROM company WHERE line_no NOT IN (SELECT line_no FROM company_kept)
UNION ALL
SELECT 'filing', line_no, CASE WHEN accession IS NULL OR cik IS NULL THEN 'null_key'
                              WHEN cik NOT IN (SELECT cik FROM company_kept)
                                OR (form IS NOT NULL AND rtrim(form) NOT IN (SELECT form FROM form_kept)) THEN 'missing_parent'
                              ELSE 'duplicate_key' END
FROM filing WHERE line_no NOT IN (SELECT line_no FROM filing_kept)""")

BUILD_FILING_COMPLETE_SQL = with_blocks(DIMENSIONS_SQL, "SELECT * FROM filing_complete")

CASCADE_DELETE_INDUSTRY_SQL = with_blocks(DIMENSIONS_SQL, """
, gone_company AS (SELECT cik FROM company_kept WHERE sic < 2000)
SELECT 'industry' AS table_name, count(*) FILTER (WHERE sic >= 2000) AS remaining,
       count(*) FILTER (WHERE sic < 2000) AS deleted FROM industry_kept
UNION ALL
SELECT 'company', count(*) FILTER (WHERE sic IS NULL OR sic >= 2000), count(*) FILTER (WHERE sic < 2000)
FROM company_kept
UNION ALL
SELECT 'filing', count(*) FILTER (WHERE cik NOT IN (SELECT cik FROM gone_company)),
       count(*) FILTER (WHERE cik IN (SELECT cik FROM gone_company))
FROM filing_kept""")

CASCADE_UPDATE_SIC_SQL = with_blocks(DIMENSIONS_SQL, """
SELECT cik, CASE WHEN sic < 2000 THEN sic + 10000 ELSE sic END AS sic FROM company_kept""")

CO_FILER_ACCESSIONS_SQL = with_blocks(DIMENSIONS_SQL, """
SELECT accession, count(DISTINCT cik) AS filers, list_sort(list(DISTINCT cik)) AS ciks
FROM filing_kept GROUP BY accession HAVING count(*) >= 2""")

FILING_COUNTS_PER_COMPANY_SQL = with_blocks(DIMENSIONS_SQL, """
SELECT cik, form, CAST(year(filing_date) AS INTEGER) AS filing_year, count(*) AS filings
FROM filing_kept GROUP BY ALL""")

CO_FILER_GROUPS_SQL = "WITH RECURSIVE " + DIMENSIONS_SQL.strip() + """,
edges AS (SELECT DISTINCT a.cik AS src, b.cik AS dst FROM filing_kept a
          JOIN filing_kept b ON a.accession = b.accession AND a.cik <> b.cik),
reach(cik, other) AS (
  SELECT cik, cik FROM company_kept
  UNION
  SELECT r.cik, e.dst FROM reach r JOIN edges e ON e.src = r.other)
SELECT cik, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY cik"""

EXTRACT_COMPANY_SQL = with_blocks(DIMENSIONS_SQL, """
SELECT cik, rtrim(substr(name, 1, 40)) AS name FROM company_kept""")

EXTRACT_FILING_SQL = with_blocks(DIMENSIONS_SQL, "SELECT accession, cik, filing_date, form FROM filing_kept")


def _small(expr: str) -> str:
    return f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


REPAIR_FILINGS_SQL = with_blocks(DIMENSIONS_SQL, f"""
, alike AS (SELECT {_small("form")} AS small, min(form) AS form FROM form_kept GROUP BY ALL HAVING count(*) = 1),
spelt AS (
  SELECT rtrim(l.accession) AS accession, l.cik, l.line_no, rtrim(l.form) AS was,
         CASE WHEN rtrim(l.form) IN (SELECT form FROM form_kept) THEN rtrim(l.form)
              WHEN trim(l.form) IN (SELECT form FROM form_kept) THEN trim(l.form)
              ELSE coalesce(a.form, trim(l.form)) END AS form,
         {sql_date("rtrim(l.filing_date)")} AS read_date,
         regexp_replace(regexp_replace(trim(l.filing_date), '^([0-9]{{4}})([0-9]{{2}})([0-9]{{2}})$', '\\1-\\2-\\3'),
                        '^([0-9]{{4}})/([0-9]{{1,2}})/([0-9]{{1,2}})$', '\\1-\\2-\\3') AS date_text
  FROM filing l LEFT JOIN alike a ON {_small("trim(l.form)")} = a.small)
SELECT accession, cik, {sql_date("date_text")} AS filing_date, form, line_no,
       coalesce(form <> was, false) AS form_repaired,
       {sql_date("date_text")} IS NOT NULL AND read_date IS NULL AS date_repaired
FROM spelt
WHERE accession IS NOT NULL AND cik IN (SELECT cik FROM company_kept)
  AND (form IS NULL OR form IN (SELECT form FROM form_kept))
QUALIFY row_number() OVER (PARTITION BY accession, cik ORDER BY line_no) = 1""")
