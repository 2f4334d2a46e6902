"""Merging scraped profiles into the company table, on made-up companies."""

from __future__ import annotations

import datetime as dt

from filingscope.operators.profiles import upsert_company_profiles

T1 = dt.datetime(2016, 1, 2, 3, 4, 5)
T2 = dt.datetime(2016, 1, 5, 6, 7, 8)


def test_upsert_rules(spark):
    company = spark.createDataFrame(
        [(1, "Alder Mills", 2000, "1 Mill Rd", "555-0100", "DE", 2),
         (2, "Birch Inc", None, "2 Birch Rd", None, "NY", 3),
         (3, "Cedar Co", 3000, "3 Cedar Way", "555-0300", "CA", 4)],
        "cik long, name string, sic long, address string, phone string, "
        "state_inc string, line_no long")
    industry = spark.createDataFrame([(2000, "Food"), (3000, "Rubber")],
                                     "sic long, industry_desc string")
    profiles = spark.createDataFrame(
        [  # older and newer fetch of company 1: the newer one wins
         (1, T1, "Old Name", "2000", "DE", "old addr", "old phone"),
         (1, T2, "Alder Mills Ltd", "9999", "  ", "1 Mill Road", None),
         # every field empty: ignored
         (2, T2, None, None, None, None, None),
         # new companies: a known industry code, and an unknown one
         (4, T1, "Dogwood", "3000", "", "4 Dog St", "555-0400"),
         (5, T1, "Elm", "12a", "TX", None, None)],
        "cik long, fetched_at timestamp_ntz, name string, sic string, state_inc string, "
        "address string, phone string")
    got = {r["cik"]: r.asDict() for r in
           upsert_company_profiles(company, profiles, industry).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert got[1] == {"cik": 1, "name": "Alder Mills Ltd", "sic": 2000, "address": "1 Mill Road",
                      "phone": "555-0100", "state_inc": "DE", "line_no": 2}
    assert got[2]["name"] == "Birch Inc" and got[2]["line_no"] == 3
    assert got[3]["name"] == "Cedar Co"
    assert got[4] == {"cik": 4, "name": "Dogwood", "sic": 3000, "address": "4 Dog St",
                      "phone": "555-0400", "state_inc": None, "line_no": None}
    assert got[5]["sic"] is None and got[5]["state_inc"] == "TX"
