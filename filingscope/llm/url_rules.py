"""Block and allow web pages by host and path rules.

Every url is expanded into the host suffixes and path prefixes that a rule
could name.  These expressions meet the rules in an equi-join on the first
bytes of their digests; the full digest then confirms the match, and the
longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
         ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a url; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1))
    rest = F.coalesce(F.substring(url, F.length(rest) + 4, F.length(url)), F.lit(""))
    pattern = "^([^/?#]*)([^?#]*)"
    return (F.translate(F.regexp_extract(rest, pattern, 1), _UPPER, _LOWER),
            F.regexp_extract(rest, pattern, 2))


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, path), 256)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host, path, rule, verdict`` to ``page_id`` of every row of ``pages``.

    ``rules(host, path, verdict)``: a rule fits its host and all subdomains if
    the url's path starts with the rule's.  The longest fitting rule decides
    (on a tie the one with the longer host; of equal rules with different
    verdicts ``block``); without one the verdict is ``default``.  Rules with a
    null part fit nothing.  Urls are judged once each, however often they occur.
    """
    rules = (rules.dropna(subset=["host", "path", "verdict"])
             .groupBy("host", "path").agg(F.max("verdict").alias("verdict")))
    # Only suffixes of as many labels, and prefixes of as many characters, as
    # some rule has can match; both lists are bounded by what a rule can name.
    shapes = rules.agg(F.collect_set(F.size(F.split("host", "[.]"))).alias("labels"),
                       F.collect_set(F.length("path")).alias("lengths")).first()
    host, path = host_and_path(F.col("url"))
    urls = (pages.select("url").distinct().withColumn("host", host).withColumn("path", path))
    labels = F.array(*[F.lit(n) for n in sorted(shapes.labels)]).cast("array<int>")
    lengths = F.array(*[F.lit(n) for n in sorted(shapes.lengths)]).cast("array<int>")
    expressions = (
        urls.where(F.col("host") != "")
        .withColumn("__labels", F.explode(labels))
        .where(F.size(F.split("host", "[.]")) >= F.col("__labels"))
        .withColumn("__host", F.expr("substring_index(host, '.', -__labels)"))
        .withColumn("__length", F.explode(lengths))
        .where(F.length("path") >= F.col("__length"))
        .withColumn("__digest", _digest(F.col("__host"), F.expr("left(path, __length)")))
        .select("url", "__digest", F.left("__digest", F.lit(8)).alias("__short")))
    listed = rules.select(
        F.concat("host", "path").alias("rule"), "verdict", F.length("host").alias("__host_length"),
        _digest(F.col("host"), F.col("path")).alias("__full"),
        F.left(_digest(F.col("host"), F.col("path")), F.lit(8)).alias("__short"))
    decided = (expressions.join(listed, "__short").where(F.col("__digest") == F.col("__full"))
               .groupBy(F.col("url").alias("__url"))
               .agg(F.max(F.struct(F.length("rule"), "__host_length", "rule", "verdict")).alias("__best")))
    judged = pages.select("page_id", "url").join(decided, F.col("url") == F.col("__url"), "left")
    return judged.select("page_id", host.alias("host"), path.alias("path"),
                         F.col("__best.rule").alias("rule"),
                         F.coalesce("__best.verdict", F.lit(default)).alias("verdict"))


def judged_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the url of every stored page by the standing rules."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet")
    return judge_urls(pages, spark.createDataFrame(RULES, "host string, path string, verdict string"))


JUDGED_PAGES_SQL = r"""
with rules(host, path, verdict) as (values ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
    ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
parts as (
  select page_id, case when contains(url, '://') then substr(url, instr(url, '://') + 3) else '' end as rest
  from pages),
pages_split as (
  select page_id,
    translate(regexp_extract(rest, '^([^/?#]*)([^?#]*)', 1),
      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') as host,
    regexp_extract(rest, '^([^/?#]*)([^?#]*)', 2) as path
  from parts)
select p.page_id, coalesce(any_value(p.host), '') as host, coalesce(any_value(p.path), '') as path,
  max_by(r.host || r.path, length(r.host || r.path)) as rule,
  coalesce(max_by(r.verdict, length(r.host || r.path)), 'allow') as verdict
from pages_split p left join rules r
  on (p.host = r.host or ends_with(p.host, '.' || r.host)) and starts_with(p.path, r.path)
group by p.page_id
"""
