"""Reports over ``base_table``: what people, not robots, look at.

Top-k reports take the k best with ``orderBy(...).limit(k)`` (each task keeps
its own k, one task merges k per task) and only then number the rows, so no
report sorts the whole table in one partition.  Per-group top-k use
``row_number() <= k`` windows, which Spark limits per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

def _rows():
    """Row count of a group."""
    return F.count(F.lit(1))


def _ranked_top(counts: DataFrame, order: list, k: int) -> DataFrame:
    top = counts.orderBy(*order).limit(k)
    # At most k rows remain, so numbering them in one partition is cheap.
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_companies(base_table: DataFrame, k: int = 10) -> DataFrame:
    """Companies with the most human requests; ties by cik ascending."""
    counts = base_table.groupBy("cik").agg(_rows().alias("requests"), F.first("name").alias("name"))
    return _ranked_top(counts, [F.desc("requests"), F.asc("cik")], k) \
        .select("rank", "cik", "name", "requests")


def top_filings(base_table: DataFrame, k: int = 10) -> DataFrame:
    """Filings (cik, accession) with the most requests; ties by cik, accession."""
    counts = base_table.groupBy("cik", "accession").agg(
        _rows().alias("requests"), F.first("form").alias("form"),
        F.first("filing_date").alias("filing_date"), F.first("name").alias("name"))
    return _ranked_top(counts, [F.desc("requests"), F.asc("cik"), F.asc("accession")], k) \
        .select("rank", "cik", "accession", "form", "filing_date", "name", "requests")


def top_forms(base_table: DataFrame, k: int = 10) -> DataFrame:
    """Form types by requests; a NULL form is its own group; ties by form, NULL last."""
    counts = base_table.groupBy("form").agg(
        _rows().alias("requests"),
        F.count_distinct("cik", "accession").alias("filings"))
    return _ranked_top(counts, [F.desc("requests"), F.asc_nulls_last("form")], k) \
        .select("rank", "form", "requests", "filings")


def top_companies_per_day(base_table: DataFrame, k: int = 5) -> DataFrame:
    """Per access_date, the k companies with the most requests that day."""
    counts = base_table.groupBy("access_date", "cik").agg(
        _rows().alias("requests"), F.first("name").alias("name"))
    w = Window.partitionBy("access_date").orderBy(F.desc("requests"), F.asc("cik"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("access_date", "rank", "cik", "name", "requests"))


def requests_per_industry(base_table: DataFrame, company: DataFrame,
                          industry: DataFrame) -> DataFrame:
    """Requests, companies and clients per industry code of the company looked at."""
    sic = company.select("cik", "sic")
    joined = base_table.select("cik", "ip_address").join(sic, "cik", "left")
    counts = joined.groupBy("sic").agg(
        _rows().alias("requests"), F.count_distinct("cik").alias("companies"),
        F.count_distinct("ip_address").alias("clients"))
    # The industry list is a fixed code table (a few dozen rows).
    desc = F.broadcast(industry.select("sic", "industry_desc"))
    return counts.join(desc, "sic", "left").select(
        "sic", "industry_desc", "requests", "companies", "clients")


def requests_per_state(base_table: DataFrame, company: DataFrame) -> DataFrame:
    """Requests, companies and clients by state of incorporation (exact text)."""
    joined = base_table.select("cik", "ip_address").join(
        company.select("cik", "state_inc"), "cik", "left")
    return joined.groupBy("state_inc").agg(
        _rows().alias("requests"), F.count_distinct("cik").alias("companies"),
        F.count_distinct("ip_address").alias("clients"))


def unique_clients_per_company(base_table: DataFrame) -> DataFrame:
    """Distinct clients, client-days and requests per company."""
    day_key = F.coalesce(F.col("access_date").cast("string"), F.lit("null"))
    return base_table.groupBy("cik").agg(
        F.first("name").alias("name"),
        F.count_distinct("ip_address").alias("clients"),
        F.count_distinct("ip_address", day_key).alias("client_days"),
        _rows().alias("requests"))


def requests_per_hour(base_table: DataFrame) -> DataFrame:
    """Requests and clients per (access_date, hour of whole_time)."""
    return (base_table.withColumn("hour", F.hour("whole_time").cast("int"))
            .groupBy("access_date", "hour")
            .agg(_rows().alias("requests"), F.count_distinct("ip_address").alias("clients")))


AGE_BANDS = [  # (band, lowest age in days, highest age in days)
    ("before_filing", None, -1), ("same_day", 0, 0), ("week", 1, 7),
    ("month", 8, 30), ("year", 31, 365), ("older", 366, None),
]


def filing_age_at_request(base_table: DataFrame) -> DataFrame:
    """Requests and distinct filings per band of (access_date - filing_date)."""
    age = F.datediff("access_date", "filing_date")
    band = F.when(age.isNull(), F.lit("unknown"))
    for name, low, high in AGE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (age >= low)
        if high is not None:
            cond = cond & (age <= high)
        band = band.when(cond, F.lit(name))
    return (base_table.withColumn("age_band", band).groupBy("age_band")
            .agg(_rows().alias("requests"),
                 F.count_distinct("cik", "accession").alias("filings")))


def company_daily_rank(base_table: DataFrame) -> DataFrame:
    """Each company's rank per day by requests, with its rank the calendar day before."""
    counts = (base_table.where(F.col("access_date").isNotNull())
              .groupBy("access_date", "cik").agg(_rows().alias("requests")))
    w = Window.partitionBy("access_date").orderBy(F.desc("requests"), F.asc("cik"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int"))
    # A window, not a join of the ranks with themselves, so that the log is read once.
    days = Window.partitionBy("cik").orderBy("access_date")
    day_before = F.lag("access_date").over(days) == F.date_sub("access_date", 1)
    return ranked.select("access_date", "cik", "requests", "rank",
                         F.when(day_before, F.lag("rank").over(days)).alias("prev_rank"))


def daily_kpis(base_table: DataFrame) -> DataFrame:
    """Requests, distinct clients, companies and filings per access_date."""
    return base_table.groupBy("access_date").agg(
        _rows().alias("requests"), F.count_distinct("ip_address").alias("clients"),
        F.count_distinct("cik").alias("companies"),
        F.count_distinct("cik", "accession").alias("filings"))


def form_mix_per_day(base_table: DataFrame) -> DataFrame:
    """Per (access_date, form): requests and share of that day's requests.

    The day total is a window sum over the small (day, form) counts, not over
    the requests themselves.
    """
    counts = base_table.groupBy("access_date", "form").agg(_rows().alias("requests"))
    day_total = F.sum("requests").over(Window.partitionBy("access_date"))
    return counts.select("access_date", "form", "requests",
                         (F.col("requests") / day_total).alias("share"))


def popular_documents(base_table: DataFrame, k: int = 3) -> DataFrame:
    """Per company, the k most requested ``extention`` values (ties by text)."""
    counts = (base_table.where(F.col("extention").isNotNull())
              .groupBy("cik", "extention").agg(_rows().alias("requests")))
    w = Window.partitionBy("cik").orderBy(F.desc("requests"), F.asc("extention"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k).select("cik", "rank", "extention", "requests"))


def new_vs_returning_clients(base_table: DataFrame) -> DataFrame:
    """Per day, clients seen for the first time in the input and clients coming back."""
    visits = (base_table.where(F.col("access_date").isNotNull())
              .select("ip_address", "access_date").distinct())
    first = F.min("access_date").over(Window.partitionBy("ip_address"))
    is_new = F.col("access_date") == F.col("__first")
    return visits.withColumn("__first", first).groupBy("access_date").agg(
        F.count(F.when(is_new, 1)).alias("new_clients"),
        F.count(F.when(~is_new, 1)).alias("returning_clients"))


def company_rolling_requests(base_table: DataFrame, first_day: str, last_day: str,
                             window_days: int = 3) -> DataFrame:
    """Each company's requests per calendar day and the moving total over
    ``window_days`` days, zero days included.

    Every daily count is spread to the days it counts for (itself and the next
    ``window_days - 1``) and summed: no window sort, no join against a calendar.
    """
    start, end = F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day))
    rows = base_table.where(F.col("access_date").isNotNull())
    daily = rows.groupBy("cik", "access_date").agg(_rows().alias("n"))
    spread = daily.select(
        "cik", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1))).alias("__off"), "n",
        "access_date")
    spread = spread.select(
        "cik", F.date_add("access_date", F.col("__off")).alias("access_date"),
        F.when(F.col("__off") == 0, F.col("n")).otherwise(0).alias("requests"),
        F.col("n").alias("requests_3d"))
    grid = (rows.select("cik").distinct()
            .select("cik", F.explode(F.sequence(start, end)).alias("access_date"))
            .withColumn("requests", F.lit(0).cast("bigint"))
            .withColumn("requests_3d", F.lit(0).cast("bigint")))
    return (grid.unionByName(spread.where(F.col("access_date").between(start, end)))
            .groupBy("cik", "access_date")
            .agg(F.sum("requests").cast("bigint").alias("requests"),
                 F.sum("requests_3d").cast("bigint").alias("requests_3d")))


def days_to_first_request(filing_complete: DataFrame, base_table: DataFrame,
                          first_day: str, last_day: str) -> DataFrame:
    """For filings dated in [first_day, last_day]: the first request on or
    after the filing date, and the days it took."""
    filings = filing_complete.where(
        F.col("filing_date").between(F.to_date(F.lit(first_day)), F.to_date(F.lit(last_day)))
    ).select("cik", "accession", "filing_date")
    days = (base_table.where(F.col("access_date").isNotNull())
            .select("cik", "accession", "access_date").distinct())
    firsts = (days.join(filings, ["cik", "accession"])
              .where(F.col("access_date") >= F.col("filing_date"))
              .groupBy("cik", "accession").agg(F.min("access_date").alias("first_request_date")))
    return (filings.join(firsts, ["cik", "accession"], "left")
            .withColumn("days", F.datediff("first_request_date", "filing_date").cast("int"))
            .select("cik", "accession", "filing_date", "first_request_date", "days"))


def filing_counts_per_company(filing: DataFrame) -> DataFrame:
    """Kept filings per (cik, form, filing year)."""
    return (filing.withColumn("filing_year", F.year("filing_date").cast("int"))
            .groupBy("cik", "form", "filing_year").agg(_rows().alias("filings")))


def co_filer_accessions(filing: DataFrame) -> DataFrame:
    """Accessions with two or more kept filing rows, and their filers in order.

    The filer list of one accession is bounded by the number of companies
    that can co-sign a filing, so collecting it per accession is safe.
    """
    return (filing.groupBy("accession")
            .agg(_rows().alias("__rows"), F.count_distinct("cik").alias("filers"),
                 F.array_sort(F.collect_set("cik")).alias("ciks"))
            .where(F.col("__rows") >= 2).select("accession", "filers", "ciks"))
