"""Loading the four dimensions parents first: industry and form, then company,
then filing.

Each table is cleaned (text loses trailing spaces; case is kept and compared
exactly), then a line is kept when its key is set, its references point to
kept parent lines, and no kept line with the same key comes earlier
(``line_no``).  Every input line is either kept or rejected with a reason:
``null_key``, else ``missing_parent``, else ``duplicate_key``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingscope.functions import parse_date
from filingscope.operators.integrity import (
    DUPLICATE_KEY,
    first_per_key,
    flag_missing_parent,
    flag_null_keys,
    keep_referenced,
)
from filingscope.schemas import DIMENSION_KEYS


@dataclass
class LoadedDimensions:
    """Kept lines of each dimension; ``rejects`` lists every refused line
    (table_name, line_no, reason) and is only planned when asked for."""

    industry: DataFrame
    form: DataFrame
    company: DataFrame
    filing: DataFrame
    _reject_plan: Callable[[], DataFrame] = field(repr=False)

    @cached_property
    def rejects(self) -> DataFrame:
        return self._reject_plan()


def rtrim_text(df: DataFrame) -> DataFrame:
    """Drop trailing spaces from every text column; empty text stays empty."""
    return df.select(*[
        F.rtrim(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType)
        else F.col(f.name) for f in df.schema.fields])


def _kept(table: str, df: DataFrame, references: list[tuple[str, DataFrame, str]]) -> DataFrame:
    for child_key, parent, parent_key in references:
        df = keep_referenced(df, parent, child_key, parent_key)
    return first_per_key(df, DIMENSION_KEYS[table])


def _rejected(table: str, df: DataFrame, references: list[tuple[str, DataFrame, str]],
              kept: DataFrame) -> DataFrame:
    keys = DIMENSION_KEYS[table]
    checked = flag_null_keys(df, keys)
    for child_key, parent, parent_key in references:
        checked = flag_missing_parent(checked, parent, child_key, parent_key)
    winners = kept.select(*keys, "line_no").withColumn("__kept", F.lit(True))
    checked = checked.join(winners, [*keys, "line_no"], "left")
    reason = F.coalesce(F.col("reason"),
                        F.when(F.col("__kept").isNull(), F.lit(DUPLICATE_KEY)))
    return (checked.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select(F.lit(table).alias("table_name"), "line_no", "reason"))


def load_dimensions(industry: DataFrame, form: DataFrame, company: DataFrame,
                    filing: DataFrame) -> LoadedDimensions:
    """Apply the key and reference rules in parents-first order.

    ``filing_date`` of a kept filing becomes a date when it reads ``YYYY-M-D``
    and is a real calendar date, else NULL; the line is kept either way.
    Industry and form are small code lists; company and filing grow with the
    data and are joined by shuffle unless adaptive execution measures them small.
    Rejected lines are computed lazily: plans that use only the kept tables
    never run the reject joins.
    """
    industry, form = rtrim_text(industry), rtrim_text(form)
    company, filing = rtrim_text(company), rtrim_text(filing)
    industry_kept = _kept("industry", industry, [])
    form_kept = _kept("form", form, [])
    company_refs = [("sic", industry_kept, "sic")]
    company_kept = _kept("company", company, company_refs)
    filing_refs = [("cik", company_kept, "cik"), ("form", form_kept, "form")]
    filing_kept = _kept("filing", filing, filing_refs)

    def rejects() -> DataFrame:
        return (_rejected("industry", industry, [], industry_kept)
                .unionByName(_rejected("form", form, [], form_kept))
                .unionByName(_rejected("company", company, company_refs, company_kept))
                .unionByName(_rejected("filing", filing, filing_refs, filing_kept)))

    filing_kept = filing_kept.withColumn("filing_date", parse_date("filing_date"))
    return LoadedDimensions(industry_kept, form_kept, company_kept, filing_kept, rejects)


_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def repair_filing_lines(filing: DataFrame, forms: DataFrame) -> DataFrame:
    """Filing lines with misspelt forms and dates put right, ready to be loaded.

    ``form`` and ``filing_date`` lose surrounding spaces.  A form that is none of
    ``forms``, but equals exactly one of them when the case of A-Z is ignored,
    becomes that one; dates written YYYYMMDD or YYYY/M/D become YYYY-M-D.
    Whatever else is wrong stays as it is, for the load to refuse.  Adds
    ``form_repaired`` (more than trailing spaces changed) and ``date_repaired``
    (the date can be read only now).
    """
    small = lambda c: F.translate(c, _CAPITALS, _SMALL)
    known = (forms.where("form IS NOT NULL").groupBy(small(F.trim("form")).alias("__small"))
             .agg(F.collect_set("form").alias("__forms")))
    was, form = F.rtrim("form"), F.trim("form")
    alike = F.filter("__forms", lambda f: small(f) == small(form))
    repaired = (F.when(F.array_contains("__forms", was), was).when(F.array_contains("__forms", form), form)
                .when(F.size(alike) == 1, F.get(alike, F.lit(0))).otherwise(form))
    date = F.regexp_replace(F.trim("filing_date"), r"^([0-9]{4})(?:([0-9]{2})([0-9]{2})|/([0-9]{1,2})/([0-9]{1,2}))\z",
                            "$1-$2$4-$3$5")
    return (filing.join(known, small(form) == F.col("__small"), "left")
            .withColumns({"__form": repaired, "__date": date})
            .withColumns({"form_repaired": F.coalesce(F.col("__form") != was, F.lit(False)),
                          "date_repaired": parse_date("__date").isNotNull() & parse_date("filing_date").isNull()})
            .withColumns({"form": F.col("__form"), "filing_date": F.col("__date")})
            .drop("__small", "__forms", "__form", "__date"))


def load_outcomes(dims: LoadedDimensions) -> DataFrame:
    """Lines per (table_name, outcome) with outcome ``kept`` or ``rejected``;
    all eight combinations appear, zero counts included."""
    kept = None
    for name in ("industry", "form", "company", "filing"):
        part = getattr(dims, name).select(F.lit(name).alias("table_name"))
        kept = part if kept is None else kept.unionByName(part)
    counts = (kept.withColumn("outcome", F.lit("kept"))
              .unionByName(dims.rejects.select("table_name")
                           .withColumn("outcome", F.lit("rejected")))
              .groupBy("table_name", "outcome").agg(F.count(F.lit(1)).alias("lines")))
    spark = counts.sparkSession
    frame = spark.createDataFrame(
        [(t, o) for t in ("industry", "form", "company", "filing")
         for o in ("kept", "rejected")], "table_name string, outcome string")
    return (frame.join(counts, ["table_name", "outcome"], "left")
            .select("table_name", "outcome",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))
