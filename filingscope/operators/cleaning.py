"""Removing robots and failures from the typed log (``processed_logs``).

A request stays when its client did not declare itself a crawler, the response
was below 400 (redirects stay), the address is known, and that address made
fewer than ``request_limit`` requests that day counting every line - errors and
crawler lines included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingscope.functions import whole_time
from filingscope.schemas import PROCESSED_LOGS_COLUMNS
from filingscope.session import measured_side

REQUEST_LIMIT = 50
STATUS_LIMIT = 400


def requests_per_client(logs: DataFrame, per_day: bool = True,
                        request_limit: int = REQUEST_LIMIT) -> DataFrame:
    """Lines per (ip_address, access_date) over the whole unfiltered log.

    A NULL date is a group of its own; NULL addresses are not counted.  The
    count is a two-phase aggregate, so a robot's many lines shrink to one
    partial count per task before the shuffle.
    """
    keys = ["ip_address", "access_date"] if per_day else ["ip_address"]
    return (logs.where(F.col("ip_address").isNotNull())
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("requests"))
            .withColumn("below_limit", F.col("requests") < request_limit))


def low_volume_clients(counts: DataFrame, request_limit: int = REQUEST_LIMIT) -> DataFrame:
    """Client-days under the limit: 49 requests stay, 50 go."""
    return counts.where(F.col("requests") < request_limit)


def drop_crawlers(logs: DataFrame) -> DataFrame:
    """Keep lines whose crawler flag is 0; a NULL flag is dropped too."""
    return logs.where(F.col("crawler") == 0)


def drop_failed_requests(logs: DataFrame, status_limit: int = STATUS_LIMIT) -> DataFrame:
    """Keep status below ``status_limit``; a NULL status is dropped."""
    return logs.where(F.col("code") < status_limit)


def _client_day_condition(logs: DataFrame, clients: DataFrame, per_day: bool) -> Column:
    cond = logs["ip_address"] == clients["ip_address"]
    if per_day:
        cond = cond & logs["access_date"].eqNullSafe(clients["access_date"])
    return cond


def keep_low_volume_requests(logs: DataFrame, clients: DataFrame,
                             per_day: bool = True) -> DataFrame:
    """Semi join: keep lines whose client-day is in ``clients``.

    Address equality never matches NULL; dates match null-safely so that lines
    with unreadable dates are judged among themselves.
    """
    return logs.join(clients, _client_day_condition(logs, clients, per_day), "left_semi")


def drop_high_volume_requests(logs: DataFrame, heavy: DataFrame,
                              per_day: bool = True) -> DataFrame:
    """Anti join: drop lines whose client-day is in ``heavy``.

    For lines with an address this equals keeping the low-volume client-days,
    but the side to match is the few heavy client-days rather than all of
    them: once measured small it is broadcast, and the log lines are then
    filtered where they are read instead of being shuffled.
    """
    return logs.join(heavy, _client_day_condition(logs, heavy, per_day), "left_anti")


def project_requests(logs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The seven ``processed_logs`` columns, adding the request timestamp.

    Columns named in ``keep`` (such as ``line_id``) follow the seven.
    """
    return logs.select(
        "ip_address", "access_date", "access_time",
        whole_time("access_date", "access_time").alias("whole_time"),
        "cik", "accession", "extention", *keep).select(*PROCESSED_LOGS_COLUMNS, *keep)


def clean_logs(logs: DataFrame, request_limit: int = REQUEST_LIMIT,
               per_day: bool = True, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed log lines -> ``processed_logs``.  Repeated requests stay repeated.

    The heavy client-days are counted first, over every line (a two-phase
    aggregate).  The rest is one lazy plan: the row filters, and an anti join
    that removes the lines of heavy client-days.
    """
    counts = requests_per_client(logs, per_day, request_limit)
    heavy = counts.where(F.col("requests") >= request_limit).drop("requests", "below_limit")
    heavy = measured_side(heavy)
    kept = drop_failed_requests(drop_crawlers(logs)).where(F.col("ip_address").isNotNull())
    return project_requests(drop_high_volume_requests(kept, heavy, per_day), keep)
