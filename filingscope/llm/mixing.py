"""Mix sources of documents to target weights by repeating or thinning them.

The words of each source are summed, its repetition rate is the target over
that sum, and each document is emitted floor(rate) times plus once more with
the remaining fraction as probability.  The extra copy is drawn from a hash of
the document's id, so reruns agree and no state is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingscope.session import scratch_dir

# Alternative seeds tried per source; the one whose draw comes nearest to the
# target is used, which matters for sources of few or very uneven documents.
SEEDS = 32
# Rows of the per-source table that may be broadcast; more are joined by shuffle.
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of runs without white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, limit: float) -> DataFrame:
    """Per source: ``source, source_size, target``.

    Sources in ascending order (null last) take ``weights`` in turn and divide
    ``share`` times the total.  No target exceeds ``limit`` times its source's
    size; what is cut goes to the others by weight, until none is above.  With
    sources ordered by limit per weight, the common level per unit of weight is
    the largest of (total - limits before) / (weights from here on).
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("source_size") / F.col("__weight"), F.col("source"))
    everything = Window.partitionBy(F.lit(1))
    pick = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
              .withColumn("__weight", pick[(F.row_number().over(ordered) - 1) % len(weights)]))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_limit.rowsBetween(0, Window.unboundedFollowing)
    total = F.lit(share) * F.sum("source_size").over(everything)
    level = ((total - F.lit(limit) * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / F.sum("__weight").over(onwards))
    return (ranked.withColumn("__level", level)
            .withColumn("__level", F.max("__level").over(everything))
            .select("source", "source_size",
                    F.least(F.lit(float(limit)) * F.col("source_size"),
                            F.col("__level") * F.col("__weight")).alias("target")))


def _extra_copy(key: Column, seed: Column, fraction: Column) -> Column:
    draw = F.shiftrightunsigned(F.xxhash64(key, seed), 11) / F.lit(float(1 << 53))
    return (draw < fraction).cast("long")


def _with_rates(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Attach each source's rate; broadcast only a table of checked size."""
    small = rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    side = (F.broadcast(rates) if small else rates).withColumnRenamed("source", "__source")
    return rows.join(side, rows["source"].eqNullSafe(F.col("__source")), "left").drop("__source")


def mixing_rates(spark: SparkSession, documents: DataFrame, weights: Sequence[float] = (3, 1, 2),
                 share: float = 1.5, limit: float = 2.0) -> tuple[DataFrame, DataFrame]:
    """Sizes per document and rates per source.

    Returns ``doc_id, source, size`` and ``source, source_size, target,
    __whole, __part, __seed``, both stored in the shared scratch folder, so the
    texts are read once.
    """
    folder = scratch_dir(spark, "mixing")
    (documents.select("doc_id", "source", word_count(F.col("text")).alias("size"))
     .write.parquet(f"{folder}/sizes"))
    sizes = spark.read.parquet(f"{folder}/sizes")
    rate = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    (source_targets(sizes, weights, share, limit)
     .withColumn("__whole", F.floor(rate)).withColumn("__part", rate - F.floor(rate))
     .write.parquet(f"{folder}/targets"))
    targets = spark.read.parquet(f"{folder}/targets")
    drawn = _with_rates(sizes, targets).groupBy("source").agg(F.array(*[
        F.sum(F.col("size") * (F.col("__whole") + _extra_copy(F.col("doc_id"), F.lit(i), F.col("__part"))))
        for i in range(SEEDS)]).alias("__drawn")).withColumnRenamed("source", "__of")
    misses = F.transform("__drawn", lambda words: F.abs(words - F.col("target")))
    (targets.join(drawn, targets["source"].eqNullSafe(F.col("__of")), "left")
     .withColumn("__seed", (F.array_position(misses, F.array_min(misses)) - 1).cast("int"))
     .select("source", "source_size", "target", "__whole", "__part", "__seed")
     .write.parquet(f"{folder}/rates"))
    return sizes, spark.read.parquet(f"{folder}/rates")


def _copies() -> Column:
    return F.col("__whole") + _extra_copy(F.col("doc_id"), F.col("__seed"), F.col("__part"))


def mixing_plan(spark: SparkSession, documents: DataFrame, **options) -> DataFrame:
    """What the mix takes of each document, one row per row of ``documents``:
    ``doc_id, size, source_size, target, taken, copies``.

    A null text has size 0; rows without a source form a source of their own;
    repeated rows are drawn alike.  An empty table gives no rows.
    """
    sizes, rates = mixing_rates(spark, documents, **options)
    return (_with_rates(sizes, rates).withColumn("copies", _copies())
            .select("doc_id", "size", "source_size", "target",
                    (F.col("size") * F.col("copies")).alias("taken"), "copies"))


def mix_sources(spark: SparkSession, documents: DataFrame, **options) -> DataFrame:
    """The mixed documents: every column of ``documents``, each row repeated as
    often as the mix takes it (possibly not at all)."""
    _, rates = mixing_rates(spark, documents, **options)
    # Whole rows travel as one column, so no name of theirs can clash with a rate's.
    rows = documents.select("doc_id", "source", F.struct("*").alias("document"))
    return (_with_rates(rows, rates)
            .select(F.explode(F.array_repeat("document", _copies().cast("int"))).alias("document"))
            .select("document.*"))


def mixed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all stored documents: sources weigh 3, 1, 2 in turn and share 150% of the words."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return mixing_plan(spark, documents).drop("copies")
