"""Exact top-k search by BM25 over an inverted index in shards.

Every input partition is indexed in shards of a few thousand documents.  Word
statistics are taken over all shards, so scores from different shards compare
and the best k of all tasks' best k are the exact answer.

Within a shard, neighbouring documents form blocks.  The largest score that each
word has in a block tells the best total a block can hold for a query; a block
whose bound does not reach the k-th best score so far is never opened (block-max
WAND).  Queries are searched many at once: the scores of frequent words form a
matrix, so that bounds and opened blocks are matrix products in short numbers.
Documents that may be among the best are then scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingscope.llm.best import BestRows
from filingscope.llm.texthash import NOT_ALPHANUMERIC, blocks, prefix_sums, span_hashes, word_spans
from filingscope.llm.workers import map_batches
from filingscope.session import scratch_dir
from filingscope.tasks import ship_by_value

K1, B = 1.2, 0.75
TOP = 10
SHARD = 4096          # documents per shard, at most
BLOCK = 6             # 2**6 neighbouring documents form a block
QUERIES = 256         # searched together
FREQUENT = 1024       # words of a shard with a row in its matrix, at most
QUERY_WORDS = 4 << 20  # words of all queries searched in one pass, about
_SHARD = "docs binary, lengths binary, words binary, firsts binary, places binary, counts binary"


def _counted(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts: first row, rows, words per row, and (row, word, count) of each distinct word."""
    for row, offsets, data in blocks(texts):
        starts, stops, rows = word_spans(data, offsets, NOT_ALPHANUMERIC)
        words = span_hashes(prefix_sums(data, lower=True), starts, stops)
        lengths = np.diff(rows)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        order = np.lexsort((words, owner))
        words, owner = words[order], owner[order]
        new = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (owner[1:] != owner[:-1]))[:len(words)])
        yield row, len(lengths), lengths, owner[new], words[new], np.diff(np.append(new, len(words)))


def build_shards(documents: DataFrame) -> DataFrame:
    """The inverted index: one row of packed arrays per shard."""
    def index(batch: pa.RecordBatch) -> Iterator[dict]:
        for at in range(0, len(batch), SHARD):
            part = batch.slice(at, SHARD)
            found = list(_counted(part.column(1)))
            place = np.concatenate([owner + row for row, _, _, owner, _, _ in found])
            word = np.concatenate([words for *_, words, _ in found])
            count = np.concatenate([counts for *_, counts in found])
            order = np.lexsort((place, word))
            word = word[order]
            firsts = np.flatnonzero(np.append(True, word[1:] != word[:-1])[:len(word)])
            arrays = (part.column(0).to_numpy(zero_copy_only=False), np.concatenate([x[2] for x in found]),
                      word[firsts], np.append(firsts, len(word)), place[order].astype(np.uint16),
                      count[order].astype(np.uint32))
            yield {name.split()[0]: pa.array([array.tobytes()], pa.binary())
                   for name, array in zip(_SHARD.split(", "), arrays, strict=True)}

    return map_batches(documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text"),
                       _SHARD, index)


def _query_words(queries: DataFrame) -> DataFrame:
    def split(batch: pa.RecordBatch) -> Iterator[dict]:
        for row, _, _, owner, words, counts in _counted(batch.column(1)):
            yield {"query_id": batch.column(0).take(pa.array(owner + row)), "word": words.view(np.int64),
                   "n": counts}

    return map_batches(queries.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text"),
                       "query_id long, word long, n long", split)


def _document_counts(shards: DataFrame, wanted: np.ndarray) -> DataFrame:
    """In how many documents each word of interest occurs; ``wanted`` preselects by 22 bits of the hash."""
    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        for words, firsts in zip(batch.column(0), batch.column(1), strict=True):
            words = np.frombuffer(words.as_buffer(), np.uint64)
            held = wanted[(words >> np.uint64(42)).astype(np.int64)]
            yield {"word": words[held].view(np.int64),
                   "documents": np.diff(np.frombuffer(firsts.as_buffer(), np.int64))[held]}

    return (map_batches(shards.select("words", "firsts"), "word long, documents long", count)
            .groupBy("word").agg(F.sum("documents").alias("documents")))


def _spread(first: np.ndarray, stop: np.ndarray) -> np.ndarray:
    """All places from first[i] up to stop[i], for each i in turn."""
    sizes = stop - first
    return np.repeat(first - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def search_shard(arrays: list[np.ndarray], queries: tuple[np.ndarray, ...], average: float, best: BestRows) -> None:
    """Offer the shard's documents to the queries' ``best`` rows, whose scores bound what is opened.

    ``queries``: ids, first word of each, then hash and weight of every word.
    """
    docs, lengths, words, firsts, places, counts = arrays
    _, starts, query_words, weights = queries
    if not len(words):
        return
    size, top = len(docs), best.scores.shape[1]
    at = np.minimum(np.searchsorted(words, query_words), len(words) - 1)
    known = words[at] == query_words
    usual = K1 * (1 - B + B * lengths / average)
    scores = counts * (K1 + 1) / (counts + usual[places])
    # Frequent words have a score for many documents: a row of a matrix each.
    held = np.diff(firsts)
    frequent = np.argsort(-held, kind="stable")[:FREQUENT]
    frequent = frequent[held[frequent] * 32 >= size]
    row_of = np.full(len(words), -1)
    row_of[frequent] = np.arange(len(frequent))
    postings = _spread(firsts[frequent], firsts[frequent + 1])
    table = np.zeros((len(frequent), size), np.float32)
    table[np.repeat(np.arange(len(frequent)), held[frequent]), places[postings]] = scores[postings]
    # Blocks of neighbouring documents, with each word's highest score in them.
    block_starts = np.arange(0, size, 1 << BLOCK)
    highest = np.maximum.reduceat(table, block_starts, axis=1)
    # The same postings by document, for those that come into question.
    order = np.argsort(places, kind="stable")
    own_words, own_scores = np.repeat(np.arange(len(words)), held)[order], scores[order]
    own = np.append(0, np.cumsum(np.bincount(places, minlength=size)))
    asked = np.zeros(len(words))
    for query in range(0, len(starts) - 1, QUERIES):
        bounds = starts[query:query + QUERIES + 1]
        n = len(bounds) - 1
        mine = np.flatnonzero(known[bounds[0]:bounds[-1]]) + bounds[0]
        asker = np.searchsorted(bounds, mine, "right") - 1
        row = row_of[at[mine]]
        often = row >= 0
        wanted = np.bincount(asker[often] * len(frequent) + row[often], weights[mine[often]], n * len(frequent))
        wanted = wanted.reshape(n, -1).astype(np.float32)
        rare, asker = mine[~often], asker[~often]
        first, stop = firsts[at[rare]], firsts[at[rare] + 1]
        postings = _spread(first, stop)
        limit = np.bincount(np.repeat(asker * size, stop - first) + places[postings],
                            np.repeat(weights[rare], stop - first) * scores[postings], n * size)
        limit = limit.reshape(n, size).astype(float)
        # Sums of so many short numbers are off by less than this share.
        slack = (np.diff(bounds) + 8) * 2.0 ** -22
        least = (best.least[query:query + n] * (1 - slack))[:, None]
        reached = wanted @ highest + np.maximum.reduceat(limit, block_starts, axis=1) >= least
        for i in np.flatnonzero(reached.any(axis=0)):
            askers, part = np.flatnonzero(reached[:, i]), slice(i << BLOCK, i + 1 << BLOCK)
            limit[askers, part] += wanted[askers] @ table[:, part]
        opened = (limit > 0) & (limit >= least)
        hits = []
        for i in np.flatnonzero(opened.any(axis=1)):
            found = np.flatnonzero(opened[i])
            if len(found) > top:
                near = limit[i, found]
                found = found[near >= np.partition(near, -top)[-top] * (1 - 2 * slack[i])]
            terms = np.arange(bounds[i], bounds[i + 1])[known[bounds[i]:bounds[i + 1]]]
            np.add.at(asked, at[terms], weights[terms])
            first, stop = own[found], own[found + 1]
            postings = _spread(first, stop)
            total = np.bincount(np.repeat(np.arange(len(found)), stop - first),
                                asked[own_words[postings]] * own_scores[postings], len(found))
            asked[at[terms]] = 0
            hits.append((np.full(len(found), query + i), total, docs[found]))
        if hits:
            best.add(*map(np.concatenate, zip(*hits)))


def _best_of_tasks(shards: DataFrame, sent: Broadcast, average: float, top: int) -> DataFrame:
    """Each task's best documents for every query.  What one shard has found bounds the next."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = (np.int64, np.int64, np.uint64, np.int64, np.uint16, np.uint32)
        best = BestRows(len(sent.value[0]), top, np.float64)
        for batch in batches:
            for row in range(len(batch)):
                search_shard([np.frombuffer(column[row].as_buffer(), kind)
                              for column, kind in zip(batch.columns, kinds, strict=True)], sent.value, average, best)
        query, score, doc = best.found()
        yield pa.RecordBatch.from_arrays([pa.array(sent.value[0][query]), pa.array(doc), pa.array(score)],
                                         ["query_id", "doc_id", "score"])

    return shards.mapInArrow(run, "query_id long, doc_id long, score double")


def search(spark: SparkSession, documents: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents for every query text: ``query_id, rank, doc_id, score``.

    All words of a query count, as often as they occur in it; words are runs of
    letters, digits and non-ASCII characters.  Ties go to the
    smaller id.  Null and empty texts match nothing; rows without an id are
    neither found nor used as queries.  Queries are searched in passes over the
    stored index, so that what each task holds of them stays bounded.
    """
    folder = scratch_dir(spark, "search")
    build_shards(documents).write.parquet(f"{folder}/shards")
    _query_words(queries).write.parquet(f"{folder}/queries")
    shards, asked = spark.read.parquet(f"{folder}/shards"), spark.read.parquet(f"{folder}/queries")
    size = documents.where(F.col("doc_id").isNotNull()).count()

    words = asked.count()
    passes = max(1, -(-words // QUERY_WORDS))
    total = map_batches(shards.select("lengths"), "words long", lambda batch: iter([{"words": pa.array(
        [int(np.frombuffer(x.as_buffer(), np.int64).sum()) for x in batch.column(0)], pa.int64())}])).agg(
            F.sum("words")).first()[0] or 0
    average = max(1.0, total / max(1, size))
    found = f"{folder}/found"
    for i in range(passes):
        part = asked.where(F.pmod(F.xxhash64("query_id"), F.lit(passes)) == i)
        hashes = part.select("word").distinct().toArrow()["word"].to_numpy()
        wanted = np.zeros(1 << 22, bool)
        wanted[(hashes.view(np.uint64) >> np.uint64(42)).astype(np.int64)] = True
        rarity = F.log(1 + (F.lit(size) - F.col("documents") + 0.5) / (F.col("documents") + 0.5))
        table = (part.join(_document_counts(shards, wanted), "word")
                 .select("query_id", "word", (rarity * F.col("n")).alias("weight")).toArrow())
        order = np.lexsort((table["word"].to_numpy(), table["query_id"].to_numpy()))
        ids, firsts = np.unique(table["query_id"].to_numpy()[order], return_index=True)
        sent = spark.sparkContext.broadcast((ids, np.append(firsts, len(order)), table["word"].to_numpy().view(
            np.uint64)[order], table["weight"].to_numpy()[order]))  # about QUERY_WORDS words
        _best_of_tasks(shards, sent, average, top).write.parquet(f"{found}/block={i}")
        sent.destroy()
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "doc_id")
    rows = spark.read.schema("query_id long, doc_id long, score double").parquet(found)
    return (rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .select("query_id", "rank", "doc_id", "score"))


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stored documents most like each document whose id is divisible by 100, itself included."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return search(spark, documents, documents.where(F.col("doc_id") % 100 == 0))


ship_by_value(__name__)
