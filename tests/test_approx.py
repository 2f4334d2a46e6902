"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

from pyspark.sql import functions as F

from filingscope.plans import approx
from filingscope.plans.common import base_table, typed_log


def test_distinct_estimates(spark, medium_dir):
    exact = base_table(spark, medium_dir).groupBy("cik").agg(
        F.count_distinct("ip_address").alias("x"))
    est = approx.approx_unique_clients_per_company_job(spark, medium_dir).join(exact, "cik")
    assert est.count() == exact.count()
    assert est.where(F.abs(F.col("clients_estimate") - F.col("x"))
                     > F.greatest(F.lit(2), F.col("x") * 0.05)).count() == 0
    daily_exact = typed_log(spark, medium_dir).groupBy("access_date").agg(
        F.count_distinct("ip_address").alias("x"), F.count(F.lit(1)).alias("n"))
    rows = approx.approx_daily_clients_job(spark, medium_dir).collect()
    exact_rows = {r["access_date"]: (r["x"], r["n"]) for r in daily_exact.collect()}
    assert len(rows) == len(exact_rows)
    for r in rows:
        x, n = exact_rows[r["access_date"]]
        assert r["lines"] == n
        assert abs(r["clients_estimate"] - x) <= (2 if x < 70 else 0.03 * x)


def test_heavy_hitters(spark, medium_dir):
    bt = base_table(spark, medium_dir)
    n = bt.count()
    exact = {(r["cik"], r["accession"]): r["count"]
             for r in bt.groupBy("cik", "accession").count().collect()}
    got = {(r["cik"], r["accession"]): r["requests_estimate"]
           for r in approx.approx_top_filings_job(spark, medium_dir).collect()}
    for key, count in exact.items():
        if count >= 0.005 * n:
            assert key in got
        if count < 0.0025 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n


def test_percentiles_by_rank(spark, small_dir):
    logs = typed_log(spark, small_dir).where("code IS NOT NULL AND size IS NOT NULL")
    sizes = {}
    for r in logs.select("code", "size").collect():
        sizes.setdefault(r["code"], []).append(r["size"])
    for r in approx.approx_size_percentiles_job(spark, small_dir).collect():
        values = sizes[r["code"]]
        n = len(values)
        assert r["lines"] == n
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            assert sum(x < v for x in values) <= q * n + 0.01 * n
            assert sum(x <= v for x in values) >= q * n - 0.01 * n


def test_sample_is_reproducible_and_a_sub_multiset(spark, medium_dir):
    first = approx.sample_base_table_job(spark, medium_dir)
    rows = sorted(map(tuple, first.collect()), key=str)
    assert rows == sorted(map(tuple, approx.sample_base_table_job(spark, medium_dir).collect()),
                          key=str)
    n = base_table(spark, medium_dir).count()
    assert abs(len(rows) - 0.01 * n) <= 4 * (n * 0.01 * 0.99) ** 0.5
    assert first.subtract(base_table(spark, medium_dir)).count() == 0
