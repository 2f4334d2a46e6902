"""Company profiles from fetched pages, and the key list they are fetched from.

Pages are stored, not fetched here: fetching belongs to a crawler.  A page's
value cells (class ``c2``) hold, in order, the company name, SIC code, state of
incorporation, business address and phone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingscope.functions import profile_url
from filingscope.functions.html import class_text
from filingscope.schemas import PROFILE_FIELDS

PROFILE_URL_TEMPLATE = "https://registry.example.test/company/detail?cik={cik}&view=full"
VALUE_CLASS = "c2"


def keep_fetched_pages(pages: DataFrame) -> DataFrame:
    """Pages fetched without an HTTP error and with a body."""
    return pages.where((F.col("status") < 400) & F.col("html").isNotNull())


def extract_class_text(pages: DataFrame, css_class: str) -> DataFrame:
    """One row per element carrying ``css_class`` in each kept page:
    cik, fetched_at, position (1-based, document order) and text."""
    texts = keep_fetched_pages(pages).select(
        "cik", "fetched_at", class_text(F.col("html"), css_class).alias("__texts"))
    return texts.select("cik", "fetched_at", F.posexplode("__texts").alias("__pos", "text")) \
        .select("cik", "fetched_at", (F.col("__pos") + 1).cast("int").alias("position"), "text")


def build_company_profiles(pages: DataFrame, fields: list[str] = PROFILE_FIELDS,
                           css_class: str = VALUE_CLASS) -> DataFrame:
    """One row of named fields per kept page; a missing cell is NULL."""
    texts = keep_fetched_pages(pages).select(
        "cik", "fetched_at", class_text(F.col("html"), css_class).alias("__texts"))
    return texts.select(
        "cik", "fetched_at",
        *[F.try_element_at("__texts", F.lit(i + 1)).alias(name) for i, name in enumerate(fields)])


def profile_urls(keys: DataFrame, template: str = PROFILE_URL_TEMPLATE) -> DataFrame:
    """One profile address per readable key line; repeated keys repeat.

    A key is readable when, trimmed, it is digits with an optional dot and
    digits; its value is the integer part.
    """
    text = F.trim(F.col("cik"))
    value = F.when(text.rlike(r"^[0-9]+(\.[0-9]+)?\z"),
                   F.regexp_extract(text, r"^([0-9]+)", 1).try_cast("bigint"))
    return (keys.select(value.alias("cik")).where(F.col("cik").isNotNull())
            .select("cik", profile_url(F.col("cik"), template).alias("url")))


def profiles_to_fetch(keys: DataFrame, pages: DataFrame, template: str = PROFILE_URL_TEMPLATE) -> DataFrame:
    """The listed keys without a fetched page yet: ``cik, url, attempts, last_status``.

    A key counts once however often it is listed.  One page fetched without error
    is enough, whatever later attempts gave; so a stopped crawl can go on from here.
    """
    fetched = (F.col("status") < 400) & F.col("html").isNotNull()
    tried = pages.groupBy("cik").agg(
        F.count(F.lit(1)).alias("attempts"), F.max_by("status", "fetched_at").alias("last_status"),
        F.max(F.coalesce(fetched, F.lit(False))).alias("done"))
    return (profile_urls(keys, template).distinct().join(tried, "cik", "left")
            .where(~F.coalesce("done", F.lit(False)))
            .select("cik", "url", F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_status"))


def latest_profiles(profiles: DataFrame) -> DataFrame:
    """Per cik, the profile with the latest fetched_at (a two-phase ``max_by``)."""
    cols = [c for c in profiles.columns if c != "cik"]
    return (profiles.groupBy("cik")
            .agg(F.max_by(F.struct(*cols), F.col("fetched_at")).alias("__p"))
            .select("cik", *[F.col(f"__p.{c}").alias(c) for c in cols]))


def _blank_to_null(c):
    return F.when(F.trim(c) != "", c)


def upsert_company_profiles(company: DataFrame, profiles: DataFrame,
                            industry: DataFrame) -> DataFrame:
    """Merge each company's newest profile into the company table.

    Known keys: name, address, phone and state_inc take the profile's value
    when it is not blank, else keep their own; cik, sic and line_no never
    change.  New keys are inserted with the profile's fields, sic read as an
    integer when it is digits naming a kept industry, and no line_no.
    A profile whose five fields are all NULL is ignored.
    """
    latest = latest_profiles(profiles).where(
        F.coalesce(*[F.col(f) for f in PROFILE_FIELDS]).isNotNull())
    p = latest.select("cik", *[F.col(f).alias(f"__p_{f}") for f in PROFILE_FIELDS])
    merged = company.join(p, "cik", "full")
    exists = company.select("cik").withColumn("__exists", F.lit(True))
    merged = merged.join(exists, "cik", "left")
    known = F.col("__exists").isNotNull()
    sic_text = F.col("__p_sic")
    new_sic = F.when(sic_text.rlike(r"^[0-9]+\z"), sic_text.try_cast("bigint"))
    kept_sic = industry.select(F.col("sic").alias("__sic")).withColumn("__sic_ok", F.lit(True))
    merged = merged.join(kept_sic, new_sic == F.col("__sic"), "left")
    out = []
    for f in ("name", "address", "phone", "state_inc"):
        profile_value = _blank_to_null(F.col(f"__p_{f}"))
        out.append(F.when(known, F.coalesce(profile_value, F.col(f)))
                   .otherwise(profile_value).alias(f))
    sic = F.when(known, F.col("sic")).otherwise(
        F.when(F.col("__sic_ok").isNotNull(), new_sic)).alias("sic")
    return merged.select("cik", out[0], sic, out[1], out[2], out[3],
                         F.when(known, F.col("line_no")).alias("line_no"))


DETAILS = ("name", "address", "phone", "state_inc")


def company_history(company: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every version of each company's details:
    ``cik, version, name, address, phone, state_inc, valid_from, valid_to``.

    The first version is the company's loaded row, without ``valid_from``; its
    profiles follow by ``fetched_at``.  A profile's value replaces the current one
    unless it is null, blank or differs only in white space, and a profile that
    replaces any starts a version.  A company known from profiles alone starts
    with its first value.
    """
    rows = (company.select("cik", *DETAILS, F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.lit(True).alias("loaded"))
            .unionByName(profiles.select("cik", *DETAILS, F.col("fetched_at").cast("timestamp_ntz").alias("valid_from"),
                                         F.lit(False).alias("loaded"))))
    in_time = Window.partitionBy("cik").orderBy(F.col("loaded").desc(), "valid_from", *DETAILS)
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    so_far = in_time.rowsBetween(Window.unboundedPreceding, 0)
    # White space aside, the current value is always the last one that was not blank.
    letters = {f: F.regexp_replace(f, r"(?U)\s+", "") for f in DETAILS}
    rows = rows.withColumns({f"__{f}": F.when(letters[f] != "", letters[f]) for f in DETAILS})
    rows = rows.withColumns({f"new_{f}": ~F.col("loaded") & F.col(f"__{f}").isNotNull() & ~F.col(f"__{f}").eqNullSafe(
        F.last(f"__{f}", ignorenulls=True).over(before)) for f in DETAILS})
    rows = rows.withColumns({f: F.last(F.when(F.col("loaded") | F.col(f"new_{f}"), F.col(f)), ignorenulls=True).over(so_far)
                             for f in DETAILS})
    starts = F.col("loaded")
    for f in DETAILS:
        starts = starts | F.col(f"new_{f}")
    return rows.where(starts).select(
        "cik", F.row_number().over(in_time).alias("version"), *DETAILS, "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"))
