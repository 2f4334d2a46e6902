"""The hand-made edge cases: dimension files and one log day, read from text.

Every row here is made up for the test.  The log day exercises each cleaning
rule at its boundary: 49 and 50 lines for one client, errors that count toward
the limit, crawler flags, status 399/400, NULL status, crawler and address,
integers written as decimals, a 14-field line, a bad time, a request under the
wrong company and a request for a filing the load refuses.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from filingscope.functions import fixed_width
from filingscope.operators.cleaning import clean_logs
from filingscope.operators.dimensions import load_dimensions
from filingscope.operators.enrichment import enrich_filings, enrich_requests
from filingscope.operators.integrity import KeyCollision, cascade_delete, cascade_update
from filingscope.operators.reports import top_companies, top_forms
from filingscope.operators.staging import stage_request_log
from filingscope.schemas import COMPANY_SCHEMA, FILING_SCHEMA, FORM_SCHEMA, INDUSTRY_SCHEMA
from filingscope.sources.delimited import read_access_logs, read_dimension

FORM = "form|form_desc\n10-K|Annual report\n8-K|Current report\n"
INDUSTRY = "sic|industry_desc\n2000|Food\n3000|Rubber\n"
COMPANY = """cik|name|sic|address|phone|state_inc
100|Alder Mills|2000|1 Mill Rd|555-0100|DE
200|Birch, Inc.|3000|\\N|\\N|NY
300|Cedar International Consolidated Holdings Corporation|2000|3 Cedar Way|555-0300|CA
400|Dogwood Trust|\\N|\\N|\\N|\\N
100|Alder Duplicate|2000|\\N|\\N|DE
500|Elm Orphan|9999|\\N|\\N|TX
"""
FILING = """accession|cik|filing_date|form
0000000100-15-000001|100|2015-02-03|10-K
0000000100-15-000001|200|2015-02-03|10-K
0000000300-15-000002|300|20150704|8-K
0000000400-15-000003|400|2015-09-30|\\N
0000000500-15-000004|500|2015-10-01|8-K
0000000100-15-000005|100|2015-11-02|S-9
"""
HEADER = "ip,date,time,zone,cik,accession,extention,code,size,idx,norefer,noagent,find,crawler,browser"
LOG_CASES = [  # (copies, line)
    (49, "10.0.1.aaa,2016-01-01,00:00:01,0,100,0000000100-15-000001,.txt,200,9,0,0,0,0,0,"),
    (50, "10.0.2.aaa,2016-01-01,00:00:02,0,100,0000000100-15-000001,.txt,200,9,0,0,0,0,0,"),
    (30, "10.0.3.aaa,2016-01-01,00:00:03,0,100,0000000100-15-000001,.txt,200,9,0,0,0,0,0,"),
    (20, "10.0.3.aaa,2016-01-01,00:00:03,0,100,0000000100-15-000001,.txt,404,9,0,0,0,0,0,"),
    (1, "10.0.4.aaa,2016-01-01,00:00:04,0,100,0000000100-15-000001,.txt,200,9,0,0,0,0,1,"),
    (1, "10.0.5.aaa,2016-01-01,00:00:05,0,200,0000000100-15-000001,.txt,399,9,0,0,0,0,0,"),
    (1, "10.0.6.aaa,2016-01-01,00:00:06,0,100,0000000100-15-000001,.txt,400,9,0,0,0,0,0,"),
    (1, "10.0.7.aaa,2016-01-01,00:00:07,0,100,0000000100-15-000001,.txt,,9,0,0,0,0,0,"),
    (1, "10.0.8.aaa,2016-01-01,00:00:08,0,100,0000000100-15-000001,.txt,200,9,0,0,0,0,,"),
    (1, ",2016-01-01,00:00:09,0,100,0000000100-15-000001,.txt,200,9,0,0,0,0,0,"),
    (1, "10.0.10.aaa,2016-01-01,00:00:10,0.0,300.0,0000000300-15-000002,.htm,304.0,0.0,0.0,"
        "0.0,0.0,9.0,0.0,"),
    (1, "10.0.11.aaa,2016-01-01,00:00:11,0,400,0000000400-15-000003,.xml,200,9,0,0,0,0,0"),
    (1, "10.0.12.aaa,2016-01-01,noon,0,100,0000000100-15-000001,.txt,200,9,0,0,0,0,0,"),
    (1, "10.0.13.aaa,2016-01-01,00:00:13,0,300,0000000100-15-000001,.txt,200,9,0,0,0,0,0,"),
    (1, "10.0.14.aaa,2016-01-01,00:00:14,0,500,0000000500-15-000004,.txt,200,9,0,0,0,0,0,"),
]


@pytest.fixture(scope="module")
def fixture_tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("edge")
    for name, text in [("Form.csv", FORM), ("Industry.csv", INDUSTRY),
                       ("Company.csv", COMPANY), ("Filing.csv", FILING)]:
        (root / name).write_text(text)
    lines = [HEADER] + [line for copies, line in LOG_CASES for _ in range(copies)]
    (root / "logs").mkdir()
    (root / "logs" / "log20160101.csv").write_text("\n".join(lines) + "\n")
    dims = load_dimensions(
        read_dimension(spark, str(root / "Industry.csv"), INDUSTRY_SCHEMA),
        read_dimension(spark, str(root / "Form.csv"), FORM_SCHEMA),
        read_dimension(spark, str(root / "Company.csv"), COMPANY_SCHEMA),
        read_dimension(spark, str(root / "Filing.csv"), FILING_SCHEMA))
    logs = stage_request_log(read_access_logs(spark, os.path.join(root, "logs")))
    processed = clean_logs(logs)
    fc = enrich_filings(dims.filing, dims.company)
    return dims, logs, processed, fc, enrich_requests(processed, fc)


def test_dimension_load(fixture_tables):
    dims, *_ = fixture_tables
    company = {r["cik"]: r["name"] for r in dims.company.collect()}
    assert company == {100: "Alder Mills", 200: "Birch, Inc.",
                       300: "Cedar International Consolidated Holdings Corporation",
                       400: "Dogwood Trust"}
    filings = {r["cik"]: r for r in dims.filing.collect()}
    assert sorted(filings) == [100, 200, 300, 400]
    assert filings[300]["filing_date"] is None and filings[400]["form"] is None
    assert filings[100]["filing_date"] == dt.date(2015, 2, 3)
    reasons = sorted((r["table_name"], r["reason"]) for r in dims.rejects.collect())
    assert reasons == [("company", "duplicate_key"), ("company", "missing_parent"),
                       ("filing", "missing_parent"), ("filing", "missing_parent")]


def test_row_counts_through_the_pipeline(fixture_tables):
    _, logs, processed, fc, base = fixture_tables
    assert (logs.count(), processed.count(), base.count()) == (160, 55, 53)
    assert fc.count() == 4
    bad_time = processed.where(F.col("ip_address") == "10.0.12.aaa").first()
    assert bad_time["whole_time"] is None


def test_reports(fixture_tables):
    *_, base = fixture_tables
    assert {r["cik"]: r["requests"] for r in top_companies(base, 10).collect()} == {
        100: 50, 200: 1, 300: 1, 400: 1}
    assert [(r["form"], r["requests"]) for r in top_forms(base, 10).orderBy("rank").collect()] == [
        ("10-K", 51), ("8-K", 1), (None, 1)]


def test_cascades(spark, fixture_tables):
    dims, *_ = fixture_tables
    doomed = spark.createDataFrame([(2000,)], "sic long")
    _, _, company_left, company_gone = cascade_delete(dims.industry, dims.company, "sic", doomed)
    _, _, filing_left, _ = cascade_delete(dims.company, dims.filing, "cik",
                                          company_gone.select("cik"))
    assert sorted(r["cik"] for r in company_left.collect()) == [200, 400]
    assert sorted(r["cik"] for r in filing_left.collect()) == [200, 400]
    mapping = spark.createDataFrame([(2000, 2100)], "old long, new long")
    industry, company = cascade_update(dims.industry, dims.company, "sic", mapping)
    assert {r["cik"]: r["sic"] for r in company.collect()} == {
        100: 2100, 200: 3000, 300: 2100, 400: None}
    assert sorted(r["sic"] for r in industry.collect()) == [2100, 3000]
    with pytest.raises(KeyCollision):
        cascade_update(dims.industry, dims.company, "sic",
                       spark.createDataFrame([(2000, 3000)], "old long, new long"))


def test_fixed_width_extract(fixture_tables):
    dims, *_ = fixture_tables
    name = dims.company.where("cik = 300").select(fixed_width("name", 40)).first()[0]
    assert name == "Cedar International Consolidated Holding"
