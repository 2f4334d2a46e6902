"""Reports on the raw traffic and on the health of the staged log.

These look at every current line (robots, errors and unreadable values
included), so they size what the cleaning rules remove and what the staging
rules could not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingscope.functions import clean_text, is_clock_time, parse_date, parse_int, whole_time
from filingscope.operators.cleaning import REQUEST_LIMIT, STATUS_LIMIT, requests_per_client
from filingscope.schemas import LOG_FIELDS, LOG_INT_FIELDS

def _rows():
    """Row count of a group."""
    return F.count(F.lit(1))


def high_volume_clients(logs: DataFrame, request_limit: int = REQUEST_LIMIT) -> DataFrame:
    """Client-days at or above the limit and what they asked for."""
    valid_time = F.when(is_clock_time("access_time"), F.col("access_time"))
    stats = (logs.where(F.col("ip_address").isNotNull())
             .groupBy("ip_address", "access_date")
             .agg(_rows().alias("requests"),
                  F.count(F.when(F.col("crawler") == 1, 1)).alias("crawler_lines"),
                  F.count(F.when(F.col("code") >= STATUS_LIMIT, 1)).alias("error_lines"),
                  F.count_distinct("cik", "accession").alias("filings"),
                  F.min(valid_time).alias("first_time"),
                  F.max(valid_time).alias("last_time")))
    return stats.where(F.col("requests") >= request_limit)


def traffic_filter_summary(logs: DataFrame, request_limit: int = REQUEST_LIMIT) -> DataFrame:
    """Per access_date, lines charged to the first cleaning rule they fail.

    Rules in order: no_address, crawler (flag not 0, NULL included), failed
    (status NULL or >= 400), volume (client-day at or above the limit);
    otherwise kept.  ``lines`` equals the sum of the five counts.

    Lines are counted per client-day first; the volume rule then needs no join.
    """
    crawler = F.coalesce(F.col("crawler") != 0, F.lit(True))
    failed = ~crawler & F.coalesce(F.col("code") >= STATUS_LIMIT, F.lit(True))
    client_days = logs.groupBy("ip_address", "access_date").agg(
        _rows().alias("all"), F.count_if(crawler).alias("crawlers"), F.count_if(failed).alias("failures"))
    known, heavy = F.col("ip_address").isNotNull(), F.col("all") >= request_limit
    rest = F.col("all") - F.col("crawlers") - F.col("failures")
    charged = {"no_address": (~known, F.col("all")), "crawler": (known, F.col("crawlers")),
               "failed": (known, F.col("failures")), "volume": (known & heavy, rest), "kept": (known & ~heavy, rest)}
    return client_days.groupBy("access_date").agg(
        F.sum("all").alias("lines"),
        *[F.sum(F.when(where, n).otherwise(0)).alias(rule) for rule, (where, n) in charged.items()])


def status_class(code) -> F.Column:
    """``1xx`` .. ``5xx`` from the hundreds; ``other`` for other readable codes;
    ``unreadable`` for NULL."""
    return (F.when(code.isNull(), F.lit("unreadable"))
            .when(code.between(100, 599),
                  F.concat(F.floor(code / 100).cast("string"), F.lit("xx")))
            .otherwise(F.lit("other")))


def status_code_summary(logs: DataFrame) -> DataFrame:
    """Lines and distinct clients per (access_date, status class)."""
    return (logs.withColumn("status_class", status_class(F.col("code")))
            .groupBy("access_date", "status_class")
            .agg(_rows().alias("lines"), F.count_distinct("ip_address").alias("clients")))


def unmatched_requests(processed_logs: DataFrame, filing_complete: DataFrame) -> DataFrame:
    """Cleaned requests matching no filing, per (access_date, cause).

    Causes, first that applies: no_accession, no_cik, unknown_accession (no
    filing has that accession), other_filer (it exists, but not for that cik).
    """
    keys = filing_complete.select("cik", "accession")
    unmatched = processed_logs.join(keys, ["cik", "accession"], "left_anti")
    known = (filing_complete.select(F.col("accession").alias("__acc")).distinct()
             .withColumn("__known", F.lit(True)))
    flagged = unmatched.join(known, F.col("accession") == F.col("__acc"), "left")
    cause = (F.when(F.col("accession").isNull(), F.lit("no_accession"))
             .when(F.col("cik").isNull(), F.lit("no_cik"))
             .when(F.col("__known").isNull(), F.lit("unknown_accession"))
             .otherwise(F.lit("other_filer")))
    return (flagged.withColumn("cause", cause).groupBy("access_date", "cause")
            .agg(_rows().alias("requests"), F.count_distinct("ip_address").alias("clients")))


def file_day(file_name) -> F.Column:
    """The day in a log file name: the eight digits after ``log``."""
    return F.to_date(F.regexp_extract(file_name, r"log([0-9]{8})", 1), "yyyyMMdd")


def late_lines(logs: DataFrame) -> DataFrame:
    """Per log file: lines dated before or after the file's day, and unreadable dates."""
    day = F.col("file_day")
    lag_days = F.datediff(day, F.col("access_date"))
    late = F.col("access_date") < day
    return (logs.withColumn("file_day", file_day(F.col("file_name")))
            .groupBy("file_name", "file_day")
            .agg(_rows().alias("lines"),
                 F.count(F.when(late, 1)).alias("late_lines"),
                 F.max(F.when(late, lag_days)).cast("int").alias("days_late_max"),
                 F.count(F.when(F.col("access_date") > day, 1)).alias("future_lines"),
                 F.count(F.when(F.col("access_date").isNull(), 1)).alias("unreadable_dates")))


def redelivered_files(raw: DataFrame) -> DataFrame:
    """Files staged more than once, and whether the latest delivery's lines
    equal the first delivery's as a multiset of the fifteen text fields.

    The comparison is exact: lines of the two deliveries are counted per
    distinct field tuple in one aggregate, and any tuple whose two counts
    differ marks the file as changed.
    """
    deliveries = (raw.groupBy("file_name", "loaded_at").agg(_rows().alias("__lines")))
    per_file = (deliveries.groupBy("file_name")
                .agg(F.count(F.lit(1)).cast("int").alias("deliveries"),
                     F.min("loaded_at").alias("first_loaded_at"),
                     F.max("loaded_at").alias("last_loaded_at"),
                     F.max_by("__lines", "loaded_at").alias("last_lines"))
                .where(F.col("deliveries") >= 2))
    ends = per_file.select("file_name", "first_loaded_at", "last_loaded_at")
    lines = raw.join(ends, "file_name")
    side = (F.when(F.col("loaded_at") == F.col("first_loaded_at"), 1)
            .when(F.col("loaded_at") == F.col("last_loaded_at"), -1).otherwise(0))
    tuples = (lines.withColumn("__side", side).where(F.col("__side") != 0)
              .groupBy("file_name", *LOG_FIELDS)
              .agg(F.sum("__side").alias("__balance")))
    changed = (tuples.where(F.col("__balance") != 0).select("file_name").distinct()
               .withColumn("__changed", F.lit(True)))
    return (per_file.join(changed, "file_name", "left")
            .select("file_name", "deliveries", "first_loaded_at", "last_loaded_at",
                    F.col("last_lines").cast("bigint").alias("last_lines"),
                    F.col("__changed").isNull().alias("same_content")))


PARSED_FIELDS = [*LOG_INT_FIELDS, "access_date", "access_time"]


def _field_reading(name: str):
    """(present, readable) expressions for one raw text field."""
    text = clean_text(name)
    if name in LOG_INT_FIELDS:
        value = parse_int(text, LOG_INT_FIELDS[name])
    elif name == "access_date":
        value = parse_date(text)
    else:
        value = F.when(is_clock_time(text), text)
    return text.isNotNull(), value.isNotNull()


def unreadable_values(lines: DataFrame) -> DataFrame:
    """Every present value that fails to read: line_id, field_name, value."""
    parts = []
    for name in PARSED_FIELDS:
        present, readable = _field_reading(name)
        parts.append(F.when(present & ~readable, F.struct(
            F.lit(name).alias("field_name"), F.col(name).alias("value"))))
    return (lines.select("line_id", F.explode(F.filter(F.array(*parts), lambda x: x.isNotNull()))
                         .alias("__bad"))
            .select("line_id", "__bad.field_name", "__bad.value"))


def parse_failures(lines: DataFrame) -> DataFrame:
    """Per checked field: present values and present values that fail to read.

    One pass computes all 22 counts; the single result row is then unpivoted.
    """
    aggs = []
    for name in PARSED_FIELDS:
        present, readable = _field_reading(name)
        aggs += [F.count(F.when(present, 1)).alias(f"{name}__present"),
                 F.count(F.when(present & ~readable, 1)).alias(f"{name}__unreadable")]
    totals = lines.agg(*aggs)
    pairs = ", ".join(f"'{n}', `{n}__present`, `{n}__unreadable`" for n in PARSED_FIELDS)
    return totals.selectExpr(
        f"stack({len(PARSED_FIELDS)}, {pairs}) AS (field_name, present, unreadable)")


__all__ = [
    "high_volume_clients", "late_lines", "parse_failures", "redelivered_files",
    "status_code_summary", "traffic_filter_summary", "unmatched_requests",
    "unreadable_values", "LOG_FIELDS",
]


def log_completeness(logs: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per server and log day, whether its file came and how long it was silent:
    ``server, log_day, delivered, lines, silence_start, silence_seconds``.

    A file ``log20160105_w002.csv`` is server w002's for that day; lines count for
    the day they are dated, whichever of the server's files holds them.  The
    silence is the longest stretch of the day without a line, the earliest if
    several are equally long.  Lines are first counted per second, so that a busy
    day is ordered as at most 86,400 rows.
    """
    name = r"^log([0-9]{8})_(\w+)\.csv\z"
    lines = (logs.where(F.col("file_name").rlike(name))
             .select(F.regexp_extract("file_name", name, 2).alias("server"),
                     F.to_date(F.regexp_extract("file_name", name, 1), "yyyyMMdd").alias("file_day"),
                     F.col("access_date").alias("log_day"), whole_time("access_date", "access_time").alias("time"))
             .groupBy("server", "file_day", "log_day",
                      (F.hour("time") * 3600 + F.minute("time") * 60 + F.second("time")).alias("second"))
             .agg(F.count(F.lit(1)).alias("lines")))
    days = F.explode(F.sequence(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))).alias("log_day")
    grid = lines.select("server").distinct().select("server", days)
    files = lines.select("server", F.col("file_day").alias("log_day"), F.lit(True).alias("delivered")).distinct()
    none = F.lit(0).cast("long").alias("lines")
    moments = (lines.select("server", "log_day", "second", "lines")
               .unionByName(grid.select("server", "log_day", F.explode(F.array(F.lit(0), F.lit(86400))).alias("second"), none)))
    after = Window.partitionBy("server", "log_day").orderBy("second")
    silence = F.struct((F.lead("second").over(after) - F.col("second")).alias("seconds"), (-F.col("second")).alias("start"))
    longest = (moments.groupBy("server", "log_day", "second").agg(F.sum("lines").alias("lines"))
               .withColumn("silence", F.when(F.col("second").isNotNull(), silence))
               .groupBy("server", "log_day").agg(F.sum("lines").alias("lines"), F.max("silence").alias("silence")))
    start = F.col("log_day").cast("timestamp_ntz") + F.make_dt_interval(secs=-F.col("silence.start"))
    return (grid.join(longest, ["server", "log_day"]).join(files, ["server", "log_day"], "left")
            .select("server", "log_day", F.coalesce("delivered", F.lit(False)).alias("delivered"), "lines",
                    start.alias("silence_start"), F.col("silence.seconds").cast("long").alias("silence_seconds")))
