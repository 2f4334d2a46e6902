"""Tell well-formed text from junk without reviewed examples.

Simple heuristics, such as "mostly capitals" or "the same words over and over",
each recognise some kinds of junk.  Expectation-maximisation over the votes on
all documents estimates how far each can be trusted (see weaklabels), and a
linear model over hashed word shapes learns from the resulting probabilities, so
that it can also judge texts on which no heuristic fires.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from filingscope.llm.texthash import blocks, mix, prefix_sums, span_hashes, word_spans
from filingscope.llm.weaklabels import fit_linear, posterior_labels
from filingscope.llm.workers import map_batches
from filingscope.tasks import ship_by_value

SAMPLE = 20_000    # documents used for training, at most about this many
WIDTH = 1024       # hashed word shapes
KEEP = 0.5         # least score of a document worth keeping

# Classes of bytes: 0 lower case and all non-ASCII, 1 upper case, 2 digit,
# 3 sentence marks, and 4 and up for every other mark.
_CLASS = np.zeros(256, np.int64)
for _byte in range(33, 127):
    _char = chr(_byte)
    _CLASS[_byte] = (0 if _char.islower() else 1 if _char.isupper() else 2 if _char.isdigit()
                     else 3 if _char in ".,;:?'\"()-" else 4 + _byte % 16)

# Shares of a text's words, and from which share on a heuristic calls it junk.
HEURISTICS = {"capitals": 0.4, "marks": 0.2, "bars": 0.1, "stutter": 0.1, "repeated": 0.5, "digits": 0.5}


def _shapes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per block: (rows, heuristics) shares, and (rows, WIDTH) shares of word shapes."""
    for _, offsets, data in blocks(texts):
        starts, stops, rows = word_spans(data, offsets)
        count = len(rows) - 1
        row = np.repeat(np.arange(count), np.diff(rows))
        words = span_hashes(prefix_sums(data, lower=True), starts, stops)
        first, last = _CLASS[data[starts]], _CLASS[data[stops - 1]]
        second = _CLASS[data[np.minimum(starts + 1, stops - 1)]]
        stutter = np.append(False, (words[1:] == words[:-1]) & (row[1:] == row[:-1]))[:len(words)]
        pair = mix(words + mix(np.append(words[1:], np.uint64(0))[:len(words)]) + row.astype(np.uint64))
        _, place, times = np.unique(pair, return_inverse=True, return_counts=True)
        repeated = times[place] > 2
        total = np.maximum(1, np.diff(rows))
        share = lambda which: np.bincount(row, which, minlength=count) / total
        shares = np.stack([share(x) for x in (
            (first == 1) & (second == 1), last >= 4, data[starts] == ord("|"), stutter, repeated, first == 2)], axis=1)
        shape = first + 32 * second + 1024 * last + 32768 * stutter + 65536 * repeated
        hashed = (mix(shape.astype(np.uint64) + np.uint64(1)) % np.uint64(WIDTH)).astype(np.int64)
        table = np.bincount(row * WIDTH + hashed, minlength=count * WIDTH).reshape(count, WIDTH)
        yield shares, table / total[:, None]


def vote_patterns(documents: DataFrame) -> DataFrame:
    """``pattern, n``: how many documents each combination of heuristics calls junk.

    Bit i of a pattern is the vote of the i-th heuristic, so there are at most
    2 ** 6 rows, however many documents there are.
    """
    def vote(batch: pa.RecordBatch) -> Iterator[dict]:
        for shares, _ in _shapes(batch.column(0)):
            yield {"pattern": _patterns(shares)}

    return map_batches(documents.select("text"), "pattern int", vote).groupBy("pattern").agg(
        F.count(F.lit(1)).alias("n"))


def _patterns(shares: np.ndarray) -> pa.Array:
    votes = shares >= np.array(list(HEURISTICS.values()))
    return pa.array((votes << np.arange(votes.shape[1])).sum(axis=1), pa.int32())


def train_quality(documents: DataFrame, sample: int = SAMPLE) -> np.ndarray:
    """Weights of the shapes, the constant last, of a model for junk.

    How far each heuristic can be trusted is estimated from the votes on all
    documents; only the linear model is fitted on about ``sample`` of them.
    """
    seen = vote_patterns(documents).toPandas()
    if not len(seen):
        return np.append(np.zeros(WIDTH), -3.0)
    votes = (seen.pattern.to_numpy()[:, None] >> np.arange(len(HEURISTICS))) & 1 > 0
    junk = np.zeros(1 << len(HEURISTICS))
    junk[seen.pattern] = posterior_labels(votes, 0.1, counts=seen.n.to_numpy())

    def describe(batch: pa.RecordBatch) -> Iterator[dict]:
        for shares, table in _shapes(batch.column(0)):
            yield {"pattern": _patterns(shares),
                   "shapes": pa.array([np.flatnonzero(t).astype(np.int32) for t in table], pa.list_(pa.int32())),
                   "shares": pa.array([t[t > 0] for t in table], pa.list_(pa.float64()))}

    share = min(1.0, sample / int(seen.n.sum()))
    chosen = documents.where(F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 20)) < int(share * (1 << 20)))
    found = map_batches(chosen.select("text"), "pattern int, shapes array<int>, shares array<double>",
                        describe).toArrow()  # bounded: at most about `sample` rows
    if not len(found):
        return np.append(np.zeros(WIDTH), -3.0)
    shapes = [np.asarray(x, np.int64) for x in found["shapes"].to_pylist()]
    rows = np.repeat(np.arange(len(shapes)), [len(x) for x in shapes])
    return fit_linear(rows, np.concatenate(shapes), np.concatenate([np.asarray(x, float) for x in
                      found["shares"].to_pylist()]), junk[found["pattern"].to_numpy()], WIDTH)


def _scores(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    return np.concatenate([np.empty(0), *[
        1 / (1 + np.exp(np.clip(table @ weights[:-1] + weights[-1], -30, 30))) for _, table in _shapes(texts)]])


def judge_quality(documents: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """All columns of ``documents`` with ``quality_score`` (0 junk to 1 good)
    appended; a column of that name is replaced.  A null, empty or blank text
    says nothing against itself and gets the score of a text without shapes."""
    weights = train_quality(documents, sample)
    documents = documents.drop("quality_score")
    text = documents.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(_scores(batch.column(text), weights))],
                                             [*batch.schema.names, "quality_score"])

    return documents.mapInArrow(score, StructType([*documents.schema, StructField("quality_score", DoubleType())]))


def keep_good_documents(documents: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The documents that the classifier does not reject, with all columns they came with."""
    weights = train_quality(documents, sample)
    text = documents.columns.index("text")

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(text), weights) >= KEEP))

    return documents.mapInArrow(keep, documents.schema)


def document_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of all stored documents, and whether to keep them."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return judge_quality(documents).select(
        "doc_id", "quality_score", (F.col("quality_score") >= KEEP).alias("keep"))


ship_by_value(__name__)
