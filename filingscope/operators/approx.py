"""Approximate answers with stated error, in one pass and bounded memory.

* distinct counts: HyperLogLog++ (``approx_count_distinct``) with a relative
  standard deviation well inside the allowed error;
* percentiles: Greenwald-Khanna summaries (``percentile_approx``);
* heavy hitters: mergeable frequent-items sketches (``approx_top_k``);
* sampling: a per-line Bernoulli draw from a hash of the line's unique id and
  a seed, so the sample does not depend on partitioning or task order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_unique_clients_per_company(base_table: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct clients per company (relative s.d. ``rsd``).

    The sketches list the clients of small companies and grow only for large
    ones, so many companies fit in a task.
    """
    size = math.ceil(2 * math.log2(1.04 / rsd))  # in bits, of a full sketch
    return base_table.groupBy("cik").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_sketch_agg("ip_address", size)), F.lit(1)).cast("bigint")
        .alias("clients_estimate"))


def approx_daily_clients(logs: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct addresses per day over all lines, with exact line counts."""
    return logs.groupBy("access_date").agg(
        F.approx_count_distinct("ip_address", rsd).cast("bigint").alias("clients_estimate"),
        F.count(F.lit(1)).alias("lines"))


def approx_size_percentiles(logs: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 90th and 99th percentile of response size per status code.

    Each returned value occurs in its group; the rank error is at most
    1 / ``accuracy`` of the group size.
    """
    rows = logs.where(F.col("code").isNotNull() & F.col("size").isNotNull())
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], accuracy)
    return (rows.groupBy("code").agg(F.count(F.lit(1)).alias("lines"), q.alias("__q"))
            .select("code", "lines", F.col("__q")[0].cast("bigint").alias("p50"),
                    F.col("__q")[1].cast("bigint").alias("p90"),
                    F.col("__q")[2].cast("bigint").alias("p99")))


def approx_top_filings(base_table: DataFrame, report_share: float = 0.005,
                       drop_share: float = 0.0025, tracked: int = 5000) -> DataFrame:
    """Filings with at least ``report_share`` of all rows, with estimated counts.

    One pass keeps a frequent-items sketch of at most ``tracked`` filings per
    task and merges the sketches.  An estimate differs from the true count by at
    most 2.7 / ``tracked`` of all rows.  Filings are reported when it reaches the
    midpoint of the two shares: every filing above ``report_share`` is then
    reported and none below ``drop_share`` is.  Rows without a company key or
    accession count towards the total only.
    """
    filing = F.when(F.col("cik").isNotNull(), F.concat(F.col("cik").cast("string"), F.lit(" "), "accession"))
    most = math.ceil(1 / drop_share)  # so many filings can reach the share
    found = base_table.agg(
        F.count(F.lit(1)).alias("total"),
        F.call_function("approx_top_k", filing, F.lit(most), F.lit(tracked)).alias("top"))
    return (found.select("total", F.inline("top"))
            .where(F.col("item").isNotNull() & (F.col("count") >= F.col("total") * ((report_share + drop_share) / 2)))
            .select(F.substring_index("item", " ", 1).cast("bigint").alias("cik"),
                    F.expr("substring(item, instr(item, ' ') + 1)").alias("accession"),
                    F.col("count").alias("requests_estimate")))


def sample_lines(rows: DataFrame, fraction: float, seed: int, id_column: str = "line_id") -> DataFrame:
    """Keep each row with probability ``fraction``, decided by a hash of its
    unique ``id_column`` and ``seed``; the id column is dropped."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_column)), F.lit(1 << 30)) / float(1 << 30)
    return rows.where(draw < fraction).drop(id_column)
