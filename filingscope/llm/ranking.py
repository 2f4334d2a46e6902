"""Exact ranked search among impact vectors ordered by length.

A document's impact vector says how much each word adds to a score; a query's
score is the inner product with its word weights.  Only words of the queries
matter, so vectors hold only those.  They are stored from the longest to the
shortest and read in buckets of neighbours:

1. By the Cauchy-Schwarz inequality no score in a bucket exceeds the product of
   the query's length and the bucket's greatest length.  Once this falls below
   the query's k-th best score, the query is done with this and all later buckets.
2. Inside a bucket, the greatest impact of each word bounds what the word can
   add.  Words whose bounds together stay below the k-th best score cannot lift
   a document by themselves; so only documents with another word are candidates,
   and only those that the remaining bounds can still lift stay.
3. What is left is scored exactly, in integers.

The longest vectors are searched first; their results are the least scores that
all tasks start from when the rest is searched.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingscope.llm.best import BestRows
from filingscope.llm.texthash import NOT_ALPHANUMERIC, blocks, prefix_sums, span_hashes, word_spans
from filingscope.llm.workers import in_steps, map_batches
from filingscope.session import scratch_dir
from filingscope.tasks import ship_by_value

TOP = 10
FIRST_SHARE = 1 / 16      # of the documents, searched first for starting scores
BUCKET = 4096             # documents per bucket, at most
QUERY_WORDS = 4 << 20     # words of all queries searched in one pass, about
_FILTER_BITS = 22


def _hashed_words(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block of texts: first row, words per row, and the hash of every word."""
    for row, offsets, data in blocks(texts):
        starts, stops, rows = word_spans(data, offsets, NOT_ALPHANUMERIC)
        yield row, np.diff(rows), span_hashes(prefix_sums(data, lower=True), starts, stops)


def _counted(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner, value) pairs in order, and how often each occurs."""
    order = np.lexsort((values, owner))
    owner, values = owner[order], values[order]
    new = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (values[1:] != values[:-1]))[:len(owner)])
    return owner[new], values[new], np.diff(np.append(new, len(owner)))


def query_words(queries: DataFrame) -> DataFrame:
    """``query, item_id, word``: the distinct words of each row, by hash."""
    def split(batch: pa.RecordBatch) -> Iterator[dict]:
        for first, counts, words in _hashed_words(batch.column(2)):
            owner, words, _ = _counted(np.repeat(np.arange(first, first + len(counts)), counts), words)
            yield {"query": batch.column(0).take(pa.array(owner)), "item_id": batch.column(1).take(pa.array(owner)),
                   "word": words.view(np.int64)}

    # Numbered, so that rows with equal ids stay queries of their own.
    return map_batches(queries.select(F.monotonically_increasing_id(), F.col("item_id").cast("long"), "text"),
                       "query long, item_id long, word long", split)


def _lists(counts: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), pa.array(values))


def word_vectors(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """``doc_id, n, words, counts``: words in the text, and the place in the
    sorted ``vocabulary`` and count of each one found there."""
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def split(batch: pa.RecordBatch) -> Iterator[dict]:
        known = sent.value
        likely = np.zeros(1 << _FILTER_BITS, bool)
        likely[known >> np.uint64(64 - _FILTER_BITS)] = True
        for first, counts, words in _hashed_words(batch.column(1)):
            held = np.flatnonzero(likely[words >> np.uint64(64 - _FILTER_BITS)])
            place = np.searchsorted(known, words[held])
            right = known[np.minimum(place, len(known) - 1)] == words[held]
            owner, place, times = _counted(np.repeat(np.arange(len(counts)), counts)[held[right]], place[right])
            sizes = np.bincount(owner, minlength=len(counts))
            yield {"doc_id": batch.column(0).slice(first, len(counts)), "n": counts,
                   "words": _lists(sizes, place.astype(np.int32)), "counts": _lists(sizes, times.astype(np.int32))}

    return map_batches(documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text"),
                       "doc_id long, n long, words array<int>, counts array<int>", split)


def _corpus_counts(vectors: DataFrame, size: int) -> tuple[int, int, np.ndarray]:
    """Documents with words, all their words, and in how many each known word occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, documents, total = np.zeros(size, np.int64), 0, 0
        for batch in batches:
            n = batch.column(0).to_numpy()
            documents, total = documents + int((n > 0).sum()), total + int(n.sum())
            seen += np.bincount(batch.column(1).flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append([-2, -1], held)),
                                          pa.array(np.append([documents, total], seen[held]))], ["word", "n"])

    counts = np.zeros(size + 2, np.int64)
    for word, n in vectors.select("n", "words").mapInArrow(count, "word long, n long").groupBy("word").agg(
            F.sum("n")).collect():  # a row per word of the queries
        counts[word] = n
    return int(counts[-2]), int(counts[-1]), counts[:size]


def impact_vectors(vectors: DataFrame, documents: int, total: int, weights: np.ndarray) -> DataFrame:
    """``doc_id, length, words, impacts``, for documents with any known word.

    ``length`` is that of the vector whose components are the impacts times the
    square root of the words' weights; so it suits queries of such components.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(weights)

    def weigh(batch: pa.RecordBatch) -> Iterator[dict]:
        sizes = np.diff(batch.column(2).offsets.to_numpy())
        words, counts = (batch.column(i).flatten().to_numpy() for i in (2, 3))
        usual = 10 + 90 * batch.column(1).to_numpy() * documents // max(1, total)
        impacts = 1_000_000_000 * counts.astype(np.int64) // (1000 * counts.astype(np.int64) + 8 * np.repeat(usual, sizes))
        squares = np.bincount(np.repeat(np.arange(len(sizes)), sizes), sent.value[words] * impacts.astype(float) ** 2,
                              minlength=len(sizes))
        yield {"doc_id": batch.column(0), "length": np.sqrt(squares), "words": batch.column(2),
               "impacts": _lists(sizes, impacts)}

    return map_batches(vectors.where(F.size("words") > 0), "doc_id long, length double, words array<int>, impacts array<long>",
                       weigh)


class Queries:
    """Words and weights of a block of queries, and the least score that each still needs."""

    def __init__(self, firsts: np.ndarray, words: np.ndarray, weights: np.ndarray) -> None:
        self.firsts, self.words, self.weights = firsts, words, weights  # words of query i: firsts[i]:firsts[i + 1]
        self.lengths = np.sqrt(np.add.reduceat(np.append(weights[words], 0), firsts[:-1]).astype(float))
        self.needed = np.ones(len(firsts) - 1, np.int64)  # scores are above 0

    def search_bucket(self, best: BestRows, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray,
                      words: np.ndarray, impacts: np.ndarray) -> None:
        """Offer a bucket's documents to the queries' best rows."""
        longest = lengths.max() * (1 + 1e-9)
        needed = np.maximum(best.least, self.needed)
        open_queries = np.flatnonzero(self.lengths * longest >= needed)
        if not len(open_queries):
            return
        order = np.argsort(words, kind="stable")
        owner, impacts = np.repeat(np.arange(len(ids)), sizes)[order], impacts[order]
        places = np.searchsorted(words[order], np.arange(len(self.weights) + 1))
        greatest = np.zeros(len(self.weights), np.int64)
        held = np.flatnonzero(np.diff(places))
        greatest[held] = np.maximum.reduceat(impacts, places[held])
        for query in open_queries:
            mine = self.words[self.firsts[query]:self.firsts[query + 1]]
            bounds = self.weights[mine] * greatest[mine]
            ranked = np.argsort(-bounds, kind="stable")
            mine, bounds = mine[ranked], bounds[ranked]
            rest = np.append(np.cumsum(bounds[::-1])[::-1], 0)  # what the words from here on can add
            if rest[0] < needed[query]:
                continue
            deciding = int(np.searchsorted(-rest, -needed[query], "right"))
            total = np.zeros(len(ids), np.int64)
            for word in mine[:deciding]:
                total[owner[places[word]:places[word + 1]]] += self.weights[word] * impacts[places[word]:places[word + 1]]
            alive = (total > 0) & (total + rest[deciding] >= needed[query])
            if not alive.any():
                continue
            for word in mine[deciding:]:
                who = owner[places[word]:places[word + 1]]
                held = alive[who]
                total[who[held]] += self.weights[word] * impacts[places[word]:places[word + 1]][held]
            found = np.flatnonzero(alive & (total >= needed[query]))
            best.add(np.full(len(found), query), total[found], ids[found])


def _search(vectors: DataFrame, queries: Queries, top: int) -> DataFrame:
    """Each task's best documents: ``query, score, doc_id``."""
    sent = vectors.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestRows(len(sent.value.needed), top)
        for batch in batches:
            for at in range(0, len(batch), BUCKET):
                part = batch.slice(at, BUCKET)
                ids, lengths = (part.column(i).to_numpy() for i in (0, 1))
                sizes = np.diff(part.column(2).offsets.to_numpy())
                sent.value.search_bucket(best, ids, lengths, sizes,
                                         *[part.column(i).flatten().to_numpy() for i in (2, 3)])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best.found()], ["query", "score", "doc_id"])

    return vectors.select("doc_id", "length", "words", "impacts").mapInArrow(run, "query long, score long, doc_id long")


def _ranked(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_pass(spark: SparkSession, documents: DataFrame, asked: pa.Table, top: int, folder: str) -> DataFrame:
    order = np.lexsort((asked["word"].to_numpy().view(np.uint64), asked["query"].to_numpy()))
    asked = asked.take(order)
    _, firsts = np.unique(asked["query"].to_numpy(), return_index=True)
    vocabulary, words = np.unique(asked["word"].to_numpy().view(np.uint64), return_inverse=True)
    word_vectors(documents, vocabulary).write.parquet(f"{folder}/words")
    vectors = spark.read.parquet(f"{folder}/words")
    size, total, seen = _corpus_counts(vectors, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * size + 2) / (2 * int(n) + 1))) for n in seen], np.int64)
    # Copies have equal lengths; by their ids, they still spread over tasks.
    (impact_vectors(vectors, size, total, weights).repartitionByRange(F.desc("length"), "doc_id")
     .sortWithinPartitions(F.desc("length"), "doc_id").write.parquet(f"{folder}/impacts"))
    vectors = spark.read.parquet(f"{folder}/impacts")

    queries = Queries(np.append(firsts, len(words)), words, weights)
    cut = vectors.approxQuantile("length", [1 - FIRST_SHARE], 0.01)
    cut = cut[0] if cut else 0.0
    _ranked(_search(vectors.where(F.col("length") >= cut), queries, top), top).write.parquet(f"{folder}/found/part=1")
    found = spark.read.parquet(f"{folder}/found/part=1")
    for query, score in found.where(F.col("rank") == top).select("query", "score").collect():  # a row per query
        queries.needed[query] = score
    shortest = float((queries.needed / np.maximum(queries.lengths, 1e-9)).min()) * (1 - 1e-9)
    rest = vectors.where((F.col("length") < cut) & (F.col("length") >= shortest))
    _ranked(_search(rest, queries, top), top).write.parquet(f"{folder}/found/part=2")
    ids = spark.createDataFrame(pa.table({"query": np.arange(len(firsts)), "item_id": asked["item_id"].take(firsts)}))
    return (_ranked(spark.read.parquet(f"{folder}/found").drop("rank"), top).join(F.broadcast(ids), "query")
            .select("item_id", "rank", "doc_id", "score"))


def rank_documents(spark: SparkSession, documents: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for every query: ``item_id, rank, doc_id, score``.

    ``documents`` has ``doc_id, text``, ``queries`` has ``item_id, text``.
    Words are runs of letters, digits and non-ASCII characters; only A-Z are
    lower-cased.  Each distinct word of a query adds its weight, which falls with
    the number of documents that hold it, times its impact, which grows with its
    occurrences and falls with the document's length.  All of it is in integers,
    so scores are exact; equal ones go by the smaller id.  Texts that are null or
    without words find nothing and are not found; documents without an id are
    left out.  Queries are searched in passes of about ``QUERY_WORDS`` words.
    """
    folder = scratch_dir(spark, "ranking")
    with in_steps(spark):
        query_words(queries).write.parquet(f"{folder}/queries")
        asked = spark.read.parquet(f"{folder}/queries")
        passes = -(-asked.count() // QUERY_WORDS)
        found = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
        for i in range(passes):
            part = asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == i).toArrow()
            if len(part):
                _search_pass(spark, documents, part, top, f"{folder}/{i}").write.parquet(f"{folder}/ranked/block={i}")
    return spark.read.schema(found.schema).parquet(f"{folder}/ranked").drop("block") if passes else found


def ranked_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stored documents that score highest for each benchmark item."""
    return rank_documents(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


# The same by scoring every document that shares a word with an item.
RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM documents),
terms AS (SELECT doc_id, word, count(*) AS tf FROM words GROUP BY ALL),
sizes AS (SELECT doc_id, sum(tf) AS n FROM terms GROUP BY ALL),
corpus AS (SELECT count(*) AS documents, CAST(sum(n) AS BIGINT) AS total FROM sizes),
weights AS (
  SELECT word, CAST(floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM terms, corpus GROUP BY word, documents),
asked AS (
  SELECT DISTINCT item_id, unnest(regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS word FROM benchmark),
scored AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * CAST(
    10 + (90 * n * documents) // total AS BIGINT)))) AS BIGINT) AS score
  FROM asked JOIN weights USING (word) JOIN terms USING (word) JOIN sizes USING (doc_id), corpus
  GROUP BY item_id, doc_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10"""


ship_by_value(__name__)
