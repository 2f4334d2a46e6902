"""How people's interest moves: between forms, over days and around new filings.

All of these take published requests (``base_table``) unless named otherwise.
Counts are made per day or client before anything is joined, and what depends on
another filing's date is looked up by key, so there are no range joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingscope.session import checkpoint_dir

STEP_MINUTES = 30
REACH_DAYS = 7
TRAILING_DAYS = 7


def _count():
    return F.count(F.lit(1))


def form_transitions(base_table: DataFrame, minutes: int = STEP_MINUTES) -> DataFrame:
    """Which form people open after which: ``form, next_form, steps, clients, share``.

    A step joins two neighbouring requests of a client for different filings, at
    most ``minutes`` apart.  ``share`` is of all steps from that form.  A client
    has fewer requests a day than the volume rule's limit, so windows stay small.
    """
    order = Window.partitionBy("ip_address").orderBy("whole_time", "cik", "accession")
    last = F.lag(F.struct("whole_time", "cik", "accession", "form")).over(order)
    steps = (base_table.where(F.col("whole_time").isNotNull()).withColumn("last", last)
             .where((F.col("last.cik") != F.col("cik")) | (F.col("last.accession") != F.col("accession")))
             .where(F.col("whole_time") - F.col("last.whole_time") <= F.make_dt_interval(mins=F.lit(minutes))))
    counts = steps.groupBy(F.col("last.form").alias("form"), F.col("form").alias("next_form")).agg(
        _count().alias("steps"), F.count_distinct("ip_address").alias("clients"))
    return counts.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("form")))


def filing_reach(filing_complete: DataFrame, base_table: DataFrame, first_day: str, last_day: str,
                 days: int = REACH_DAYS) -> DataFrame:
    """People who requested a filing in its first ``days`` days, the filing day included.

    Covers filings with at least one of these days in the log, which runs from
    ``first_day`` to ``last_day``; ``days_seen`` says how many.
    """
    first, last = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")
    end = F.date_add("filing_date", days - 1)
    seen = F.datediff(F.least(end, last), F.greatest("filing_date", first)) + 1
    filings = filing_complete.where((end >= first) & (F.col("filing_date") <= last)).select(
        "cik", "accession", "form", "filing_date", seen.alias("days_seen"))
    clients = (base_table.where(F.col("access_date").between(F.greatest("filing_date", first), F.least(end, last)))
               .groupBy("cik", "accession").agg(F.count_distinct("ip_address").alias("clients")))
    return (filings.join(clients, ["cik", "accession"], "left")
            .withColumn("clients", F.coalesce("clients", F.lit(0)).cast("long")))


def client_return_gaps(processed_logs: DataFrame) -> DataFrame:
    """Days between a client's visits: ``visits`` and the smallest, median, mean and largest gap.

    A visit is a day with requests.  The gaps of a single visit are NULL.
    """
    visits = processed_logs.where(F.col("access_date").isNotNull()).select("ip_address", "access_date").distinct()
    last = F.lag("access_date").over(Window.partitionBy("ip_address").orderBy("access_date"))
    gaps = visits.withColumn("gap", F.datediff("access_date", last))
    return gaps.groupBy("ip_address").agg(
        _count().alias("visits"), F.min("gap").alias("min_gap"), F.median("gap").alias("median_gap"),
        F.avg("gap").alias("mean_gap"), F.max("gap").alias("max_gap"))


def company_movers(base_table: DataFrame, first_day: str, last_day: str, trailing: int = TRAILING_DAYS) -> DataFrame:
    """Per day from ``first_day`` to ``last_day``, companies ranked by how far their
    requests are from their average of the ``trailing`` days before.

    Changes are compared as whole numbers (``trailing`` times the change), so
    equal ones tie exactly; ties go by cik.  A company's day counts once for
    itself and once for each later day whose average it enters.
    """
    daily = (base_table.where(F.col("access_date").isNotNull()).groupBy("cik", "access_date")
             .agg(_count().alias("n"), F.max("name").alias("name")))
    later = F.explode(F.sequence(F.lit(0), F.lit(trailing))).alias("later")
    moved = daily.select("cik", "name", "n", "access_date", later).select(
        "cik", "name", "n", "later", F.date_add("access_date", F.col("later")).alias("access_date"))
    per_day = (moved.where(F.col("access_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
               .groupBy("access_date", "cik").agg(
                   F.max("name").alias("name"), F.coalesce(F.sum(F.when(F.col("later") == 0, F.col("n"))), F.lit(0)).alias("requests"),
                   F.coalesce(F.sum(F.when(F.col("later") > 0, F.col("n"))), F.lit(0)).alias("before")))
    difference = F.col("requests") * trailing - F.col("before")
    order = Window.partitionBy("access_date").orderBy(F.abs(difference).desc(), "cik")
    return per_day.select("access_date", "cik", "name", "requests", (F.col("before") / trailing).alias("trailing_avg"),
                          (difference / trailing).alias("change"), F.row_number().over(order).alias("rank"))


def index_vs_document_share(base_table: DataFrame) -> DataFrame:
    """Per company and day, requests for a filing's index pages against its documents."""
    index = F.lower("extention").startswith("-index")
    counts = base_table.groupBy("access_date", "cik").agg(
        _count().alias("requests"), F.count(F.when(index, 1)).alias("index_requests"),
        F.count(F.when(~index, 1)).alias("document_requests"))
    known = F.col("index_requests") + F.col("document_requests")
    return counts.withColumn("index_share", F.when(known > 0, F.col("index_requests") / known))


def superseded_reads(base_table: DataFrame, filing_complete: DataFrame) -> DataFrame:
    """Per form, requests for filings that the company had already followed up with
    a newer one of the same form, and for current ones."""
    dates = filing_complete.where(F.col("form").isNotNull() & F.col("filing_date").isNotNull()).select(
        "cik", "form", "filing_date").distinct()
    next_date = F.lead("filing_date").over(Window.partitionBy("cik", "form").orderBy("filing_date"))
    read = base_table.where(F.col("access_date") >= F.col("filing_date")).join(
        dates.withColumn("next_date", next_date), ["cik", "form", "filing_date"])
    old = F.coalesce(F.col("next_date") <= F.col("access_date"), F.lit(False))
    counts = read.groupBy("form").agg(F.count(F.when(~old, 1)).alias("current_requests"),
                                      F.count(F.when(old, 1)).alias("superseded_requests"))
    return counts.withColumn("superseded_share", F.col("superseded_requests") / (
        F.col("current_requests") + F.col("superseded_requests")))


def interest_around_filings(filing_complete: DataFrame, base_table: DataFrame, first_day: str, last_day: str,
                            days: int = 3) -> DataFrame:
    """Per form and day offset, requests for a company from ``days`` days before to
    ``days`` days after it files, for filings dated ``first_day`` to ``last_day``."""
    daily = base_table.groupBy("cik", F.col("access_date").alias("day")).agg(_count().alias("n"))
    filings = (filing_complete.where(F.col("filing_date").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
               .groupBy("form", "cik", "filing_date").agg(_count().alias("filings")))
    offsets = filings.withColumn("day_offset", F.explode(F.sequence(F.lit(-days), F.lit(days))))
    around = offsets.withColumn("day", F.date_add("filing_date", F.col("day_offset"))).join(daily, ["cik", "day"], "left")
    return around.groupBy("form", "day_offset").agg(
        F.sum("filings").alias("filings"), F.sum(F.col("filings") * F.coalesce("n", F.lit(0))).alias("requests")).withColumn(
            "mean_requests", F.col("requests") / F.col("filings"))


def recover_requests(processed_logs: DataFrame, filing_complete: DataFrame) -> DataFrame:
    """Requests whose accession names one known filing, though they name another
    company or none; ``requested_cik`` is the company that they named."""
    single = filing_complete.groupBy("accession").agg(
        _count().alias("filers"), *[F.max(name).alias(name) for name in ("cik", "filing_date", "form", "name")])
    requests = processed_logs.withColumnRenamed("cik", "requested_cik")
    return (requests.join(single.where("filers = 1"), "accession").where(~F.col("cik").eqNullSafe(F.col("requested_cik")))
            .select("ip_address", "access_date", "whole_time", "cik", "accession", "extention", "filing_date", "form",
                    "name", "requested_cik"))


_CUBE = ("access_date", "sic", "form")
_CUBE_DISTINCT = {"clients": ["ip_address"], "companies": ["cik"], "filings": ["cik", "accession"]}
# The columns that each kind of total keeps.  Those of one line are prefixes of
# one order of the columns, so that one sort serves them all.
_CUBE_ORDERS = {("access_date", "sic", "form"): (0, 1, 2, 3), ("sic", "form", "access_date"): (1, 2),
                ("form", "access_date", "sic"): (1, 2)}
_CUBE_TOTALS = [order[:n] for order, lengths in _CUBE_ORDERS.items() for n in lengths]


def _total(kept: tuple[str, ...]) -> Column:
    """The total that a row belongs to if only the columns ``kept`` count."""
    levels = [F.lit(name in kept).alias(by) for name, by in zip(_CUBE, ("by_date", "by_sic", "by_form"), strict=True)]
    return F.struct(*levels, *[(F.col(name) if name in kept else F.lit(None).cast(kind)).alias(name)
                               for name, kind in zip(_CUBE, ("date", "long", "string"), strict=True)])


def _first_of_each(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per day, industry and form, how many distinct ``keys`` first occur there, for each
    of ``_CUBE_TOTALS``: added up over a total, they count its clients, companies or filings.

    Distinct rows are brought together by ``keys`` once.  A row counts for a total
    if it is the first there with its keys, so no row is copied for the totals.
    """
    seen = rows.select(*keys, *_CUBE).dropna(subset=keys).distinct().repartition(*keys)
    first = []
    for order, lengths in _CUBE_ORDERS.items():
        for n in lengths:
            # Distinct rows are the first of their kind.
            place = F.row_number().over(Window.partitionBy(*keys, *order[:n]).orderBy(*order[n:])) if n < len(order) else F.lit(1)
            seen = seen.withColumn(f"place_{len(first)}", place)
            first.append(F.count(F.when(F.col(f"place_{len(first)}") == 1, 1)))
    return seen.groupBy(*_CUBE).agg(F.array(*first).alias("counts"))


def interest_cube(base_table: DataFrame, company: DataFrame) -> DataFrame:
    """Requests, and distinct clients, companies and filings, for every combination of
    day, industry and form, with all totals.

    ``by_date``, ``by_sic`` and ``by_form`` say which columns a row is about; a
    NULL in one of these is a value of its own.
    """
    rows = (base_table.select("ip_address", "access_date", "cik", "accession", "form")
            .join(company.select("cik", "sic"), "cik", "left"))
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    requests = rows.groupBy(*_CUBE).agg(F.array_repeat(_count(), len(_CUBE_TOTALS)).alias("counts"))
    measures = {"requests": requests} | {name: _first_of_each(rows, keys) for name, keys in _CUBE_DISTINCT.items()}
    parts = [cells.select(F.explode(F.array(*[F.struct(_total(kept).alias("total"), F.col("counts")[i].alias("n"))
                                              for i, kept in enumerate(_CUBE_TOTALS)])).alias("part"))
             .select("part.total.*", *[(F.col("part.n") if name == other else F.lit(0).cast("long")).alias(other)
                                       for other in measures]) for name, cells in measures.items()]
    counts = reduce(DataFrame.unionByName, parts)
    levels = ["by_date", "by_sic", "by_form", *_CUBE]
    return counts.groupBy(*levels).agg(*[F.sum(name).alias(name) for name in measures])
