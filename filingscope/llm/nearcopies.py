"""Find documents that share most of their word shingles (grouped prefix join).

Documents are sets of five-word shingles; two link if their Jaccard similarity
reaches the threshold.  With all sets in one common order, linked sets must
share a shingle within their first few (the prefix), so only those are indexed.

1. Documents with equal prefixes and sizes form one group, indexed once.
2. Shingles that several groups have in their prefixes give candidate pairs,
   filtered by size and by where the common shingles stand.
3. Groups are expanded. Short sketches of the sets rule out most candidates, and
   the full sets of the others are compared.

A family of n near copies would give n * n / 2 pairs.  As only the connected
components are wanted, every set is first compared with a few pivots of each
common shingle.  Then only pairs that are still in different components are
enumerated, all that can reach the threshold, so no link between components is
lost.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingscope.llm.texthash import blocks, mix, shingle_sets, shingles
from filingscope.llm.workers import in_steps, map_batches, shared_rows
from filingscope.operators.graphs import connected_components
from filingscope.session import scratch_dir
from filingscope.tasks import ship_by_value

WORDS = 5
PERCENT = 75
PIVOTS = 12
BAND = 1.1             # ratio of the greatest to the smallest size in a band
_BUCKET_BITS = 18  # shingles are counted by so many bits of their hash


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


def common_shingles(documents: DataFrame) -> np.ndarray:
    """How often shingles of each hash bucket occur in all documents.

    The order of shingles puts rare ones first, so that a passage that many
    documents share does not make candidates of them all.  Each task counts into
    one array; its blocks are then added up over all tasks, a few blocks per task.
    """
    size = 1 << (_BUCKET_BITS - 6)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << _BUCKET_BITS, np.int32)
        for batch in batches:
            for _, offsets, data in blocks(batch.column(0)):
                counts += np.bincount(_bucket(shingles(data, offsets, WORDS)[0]), minlength=len(counts)).astype(np.int32)
        parts = [(i, part.tobytes()) for i, part in enumerate(counts.reshape(-1, size)) if part.any()]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in parts], pa.int64()),
                                          pa.array([part for _, part in parts], pa.binary())], ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for block, part in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                totals.setdefault(block, np.zeros(size, np.int64))
                totals[block] += np.frombuffer(part.as_buffer(), np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()),
                                          pa.array([part.tobytes() for part in totals.values()], pa.binary())], ["block", "counts"])

    found = (documents.select("text").mapInArrow(tally, "block long, counts binary").repartition("block")
             .mapInArrow(add, "block long, counts binary").collect())  # 64 rows of 32 KB
    counts = np.zeros((64, size), np.int64)
    for block, part in found:
        counts[block] = np.frombuffer(part, np.int64)
    return counts.ravel()


def _set_key(hashes: np.ndarray) -> int:
    """A hash of a sorted set."""
    places = np.arange(1, len(hashes) + 1, dtype=np.uint64)
    return int(mix(hashes + mix(places)).sum().astype(np.uint64).view(np.int64)) if len(hashes) else 0


def parities(hashes: np.ndarray) -> np.ndarray:
    """A sketch of a set: for each value of the hashes' low bits, whether an odd
    number of hashes has it.  It has two to four bits for each member of the set."""
    bits = max(64, 1 << (2 * len(hashes) - 1).bit_length()) if len(hashes) else 64
    return np.packbits(np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1)


def least_difference(left: np.ndarray, right: np.ndarray) -> int:
    """How many members at least are in only one of two sets, by their sketches."""
    if len(left) < len(right):
        left, right = right, left
    while len(left) > len(right):
        left = left[:len(left) // 2] ^ left[len(left) // 2:]
    return int(np.unpackbits(left ^ right).sum())


def shingle_index(documents: DataFrame, common: np.ndarray, percent: int) -> DataFrame:
    """``doc_id, n, key, sketch, group, prefix``: size, hash and sketch of each document's
    set, hash of its group, and the group's prefix, once per group and batch."""
    def index(batch: pa.RecordBatch) -> Iterator[dict]:
        sizes, keys, sketches, groups, prefixes, seen = [], [], [], [], [], set()
        for hashes in shingle_sets(batch.column(1), WORDS):
            n = len(hashes)
            length = n - -(-percent * n // 100) + 1 if n else 0
            prefix = hashes[np.argsort(common[_bucket(hashes)], kind="stable")[:length]]
            sizes.append(n)
            keys.append(_set_key(hashes))
            sketches.append(parities(hashes).tobytes())
            groups.append(_set_key(np.append(prefix, np.uint64(n))) if n else 0)
            prefixes.append(prefix.view(np.int64) if n and groups[-1] not in seen else None)
            seen.add(groups[-1])
        yield {"doc_id": batch.column(0), "n": pa.array(sizes, pa.int64()), "key": pa.array(keys, pa.int64()),
               "sketch": pa.array(sketches, pa.binary()),
               "group": pa.array(groups, pa.int64()), "prefix": pa.array(prefixes, pa.list_(pa.int64()))}

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"),
                       "doc_id long, n long, key long, sketch binary, group long, prefix array<long>", index)


def _promising(pairs: DataFrame, percent: int) -> DataFrame:
    """Pairs that can still reach the threshold.

    Sets that need m common shingles share at least k of them among the first
    size - m + k of both, so only those count.  What they share there and the
    most that can follow must suffice.  k is the largest that prefixes allow.
    """
    needed = F.ceil(F.lit(percent) * (F.col("na") + F.col("nb")) / (100 + percent))
    k = F.greatest(F.lit(1), needed - F.ceil(F.lit(percent) * F.greatest("na", "nb") / 100) + 1)
    # A row of weight w stands for w common shingles that end at its place.
    early = lambda place, size: F.col(place) - F.col("weight") + 1 < F.col(size) - needed + k
    following = F.least(F.col("na") - F.max("pa") - 1, F.col("nb") - F.max("pb") - 1, needed - k)
    return (pairs.where(F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent)
            .where(early("pa", "na") & early("pb", "nb"))
            .groupBy("a", "b", "na", "nb").agg((F.sum("weight") + following).alias("most"))
            .where(F.col("most") >= needed).select("a", "b"))


def _similar_sketches(index: DataFrame, classes: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` without those whose sketches differ more than linked sets can."""
    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
              .join(classes.select(F.col("class").alias("doc_id"), "n", "key"), "doc_id"))
    sketches = index.join(wanted, ["doc_id", "n", "key"]).select("doc_id", "n", "sketch").distinct()

    def compare(batch: pa.RecordBatch) -> Iterator[dict]:
        near = []
        for na, nb, left, right in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(),
                                       batch.column(4), batch.column(5), strict=True):
            needed = -(-percent * (na + nb) // (100 + percent))
            left, right = (np.frombuffer(side.as_buffer(), np.uint8) for side in (left, right))
            near.append(least_difference(left, right) <= na + nb - 2 * needed)
        mask = pa.array(near, pa.bool_())
        yield {"a": batch.column(0).filter(mask), "b": batch.column(1).filter(mask)}

    return map_batches(pairs.join(sketches.toDF("a", "na", "left"), "a").join(sketches.toDF("b", "nb", "right"), "b")
                       .select("a", "b", "na", "nb", "left", "right"), "a long, b long", compare).distinct()


def _confirmed(documents: DataFrame, index: DataFrame, classes: DataFrame, pairs: DataFrame, percent: int,
               folder: str) -> DataFrame:
    """The ``pairs(a, b)`` of sets, named by a document, that reach the threshold."""
    pairs.write.parquet(f"{folder}/candidates")
    candidates = documents.sparkSession.read.parquet(f"{folder}/candidates")
    _similar_sketches(index, classes, candidates, percent).write.parquet(f"{folder}/pairs")
    pairs = documents.sparkSession.read.parquet(f"{folder}/pairs")
    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("class")).distinct()
              .join(classes.select("class", "key"), "class"))

    def sets(batch: pa.RecordBatch) -> Iterator[dict]:
        hashes = list(shingle_sets(batch.column(2), WORDS))
        right = [_set_key(h) == key for h, key in zip(hashes, batch.column(1).to_pylist(), strict=True)]
        yield {"class": batch.column(0).filter(pa.array(right, pa.bool_())),
               "hashes": pa.array([h.tobytes() for h, ok in zip(hashes, right, strict=True) if ok], pa.binary())}

    texts = documents.select(F.col("doc_id").cast("long").alias("class"), "text").join(wanted, "class")
    map_batches(texts.select("class", "key", "text"), "class long, hashes binary", sets).write.parquet(f"{folder}/sets")
    sets_of = documents.sparkSession.read.parquet(f"{folder}/sets").dropDuplicates(["class"])

    def compare(batch: pa.RecordBatch) -> Iterator[dict]:
        linked = []
        for left, right in zip(batch.column(2), batch.column(3), strict=True):
            left, right = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
            if len(left) > len(right):
                left, right = right, left
            at = np.minimum(np.searchsorted(right, left), len(right) - 1)
            both = int((right[at] == left).sum())
            linked.append(100 * both >= percent * (len(left) + len(right) - both))
        mask = pa.array(linked, pa.bool_())
        yield {"a": batch.column(0).filter(mask), "b": batch.column(1).filter(mask)}

    (map_batches(pairs.join(sets_of.toDF("a", "left"), "a").join(sets_of.toDF("b", "right"), "b")
                 .select("a", "b", "left", "right"), "a long, b long", compare)
     .write.parquet(f"{folder}/links"))
    return documents.sparkSession.read.parquet(f"{folder}/links")


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Each set with the pivots of its shingles.

    All shingles rank sets in the same random order, so sets that share many
    shingles meet the same pivots.
    """
    pivots = members.groupBy("token").agg(F.array_distinct(F.array(*[
        F.min(F.struct(F.xxhash64("class", F.lit(i)).alias("order"), "class", "n", "place"))
        for i in range(PIVOTS)])).alias("pivots"))
    pairs = (members.join(pivots, "token").withColumn("pivot", F.explode(F.array_distinct(F.transform(
                "pivots", lambda p: F.struct(p["class"].alias("class"), p["n"].alias("n"), p["place"].alias("place"))))))
             .where(F.col("class") != F.col("pivot.class")))
    ordered = F.col("class") < F.col("pivot.class")
    choose = lambda one_side, other: F.when(ordered, F.col(one_side)).otherwise(F.col(other))
    return pairs.select(
        "token", choose("class", "pivot.class").alias("a"), choose("pivot.class", "class").alias("b"),
        choose("n", "pivot.n").alias("na"), choose("pivot.n", "n").alias("nb"),
        choose("place", "pivot.place").alias("pa"), choose("pivot.place", "place").alias("pb"), "weight").distinct()


def _remaining_pairs(members: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets in different components that can reach the threshold.

    Take the first shingle that two linked sets share: all that they share stands
    there or later, in both.  So what a set has from there on bounds the sizes of
    its partners.  Sets of a widespread passage that start with many shingles of
    their own therefore meet only the few partners that are short enough.
    """
    band = lambda size: F.floor(F.log(size.cast("double")) / math.log(BAND))
    needed = F.ceil(F.lit(percent) * (F.col("na") + F.col("nb")) / (100 + percent))
    # A row of weight w stands for w common shingles that end at its place.
    following = F.col("n") - F.col("place") + F.col("weight") - 1
    sets = lambda side: [F.col("class").alias(side), F.col("n").alias(f"n{side}"), F.col("component").alias(f"c{side}"),
                         following.alias(f"f{side}")]
    smallest = F.ceil(F.col("na") * percent / 100)
    largest = F.least(F.col("na"), F.floor(F.col("fa") * (100 + percent) / percent) - F.col("na"))
    larger = (members.select("token", *sets("a")).where(largest >= smallest)
              .withColumn("band", F.explode(F.sequence(band(smallest), band(largest)))))
    smaller = (members.select("token", *sets("b")).where(F.col("fb") >= F.ceil(F.lit(2 * percent) * F.col("nb") / (100 + percent)))
               .withColumn("band", band(F.col("nb"))))
    in_order = (F.col("nb") < F.col("na")) | ((F.col("nb") == F.col("na")) & (F.col("b") < F.col("a")))
    return (larger.join(smaller, ["token", "band"])
            .where((F.col("ca") != F.col("cb")) & in_order & (F.least("fa", "fb") >= needed)
                   & (F.col("nb") * 100 >= F.col("na") * percent)).select("a", "b").distinct())


def _components(links: DataFrame) -> DataFrame:
    nodes = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return connected_components(nodes, links).toDF("class", "component")


def near_copies(spark: SparkSession, documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Per row of ``documents``: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id that links reach from the document,
    itself included.  Texts of fewer than five words count as one shingle;
    null, empty and blank texts have none and link with nothing.  Copies always
    link; a row without an id takes the component of its copies, if any.
    """
    with in_steps(spark):
        index, named = _named_classes(spark, documents, percent)
    return (index.select("doc_id", "n", "key").join(named, ["n", "key"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def _named_classes(spark: SparkSession, documents: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The shingle index, and the component of every distinct set: ``n, key, component_id``."""
    folder = scratch_dir(spark, "nearcopies")
    shingle_index(documents, common_shingles(documents), percent).write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    filled = index.where(F.col("n") > 0)
    (filled.groupBy("n", "key", "group").agg(F.min("doc_id").alias("class")).where(F.col("class").isNotNull())
     .write.parquet(f"{folder}/classes"))
    classes = spark.read.parquet(f"{folder}/classes")

    tokens = index.select("group", F.posexplode("prefix").alias("place", "token")).select("token", "group", "place")
    one = F.lit(1).cast("long")
    length = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    crowded = classes.groupBy("group").agg(F.count(one).alias("sets")).where(F.col("sets") > 1)
    members = (shared_rows(tokens).join(classes, "group").select("token", "class", "n", "place", one.alias("weight"))
               # Sets of one group share the whole prefix.
               .unionByName(classes.join(crowded, "group").select(
                   F.col("group").alias("token"), "class", "n", (length - 1).cast("long").alias("place"),
                   length.cast("long").alias("weight"))))
    members.write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    links = _confirmed(documents, index, classes, _promising(_pivot_pairs(members), percent), percent, f"{folder}/pivots")
    placed = (members.join(_components(links), "class", "left")
              .withColumn("component", F.coalesce("component", "class")))
    split = (placed.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where(F.col("x") < F.col("y")).select("token"))
    placed.join(split, "token").write.parquet(f"{folder}/split")
    rest = _confirmed(documents, index, classes, _remaining_pairs(spark.read.parquet(f"{folder}/split"), percent),
                      percent, f"{folder}/rest")
    components = _components(links.unionByName(rest))
    (classes.join(components, "class", "left").select("n", "key", F.coalesce("component", "class").alias("component_id"))
     .write.parquet(f"{folder}/named"))
    return index, spark.read.parquet(f"{folder}/named")


def drop_near_copies(spark: SparkSession, documents: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The documents without those that have a near copy of smaller id; all
    columns stay.  Of rows with the same id one stays, rows without an id all do."""
    kept = near_copies(spark, documents, percent).where(F.col("doc_id") == F.col("component_id"))
    columns = [F.col(f"`{c}`") for c in documents.columns]
    once = documents.dropDuplicates(["doc_id"]).join(kept.select("doc_id").distinct(), "doc_id", "left_semi")
    return once.select(*columns).unionByName(documents.where(F.col("doc_id").isNull()))


def near_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group all stored documents that are copies or near copies of each other."""
    return near_copies(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))


ship_by_value(__name__)
