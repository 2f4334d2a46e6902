"""Score texts for toxicity by weak supervision.

Reviewed documents show which words, and which word beginnings, occur almost
only in toxic text.  These are dealt to many voters: lexicons of whole words and
patterns of beginnings.  A generative model of the voters (see weaklabels) gives
each sample document a probability, and a linear model over word features is
trained on these probabilities and scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingscope.llm.texthash import NOT_LETTERS, blocks, mix, prefix_sums, span_hashes, word_spans
from filingscope.llm.weaklabels import fit_linear, posterior_labels
from filingscope.llm.workers import map_batches
from filingscope.tasks import ship_by_value

SAMPLE = 12_000    # reviewed documents used for training, at most
BEGINNING = 5      # bytes of a word that make up its beginning
VOTERS = 12        # of each kind
THRESHOLD = 0.3
# A lexicon that needs no examples: common English insults.
INSULTS = "idiot moron stupid pathetic loser scum trash worthless disgusting clown dumb jerk fool imbecile filthy"
_FEATURES = 20_000
_SALT = np.uint64(0x632BE59BD9B4E019)  # keeps beginnings apart from equal words


def _word_features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per block: its first row, each row's first word, and (2, words) hashes of
    the lower-cased words and of their beginnings."""
    for row, offsets, data in blocks(texts):
        starts, stops, rows = word_spans(data, offsets, NOT_LETTERS)
        sums = prefix_sums(data, lower=True)
        yield row, rows, np.stack((span_hashes(sums, starts, stops), mix(
            span_hashes(sums, starts, np.minimum(stops, starts + BEGINNING)) ^ _SALT)))


def _training_rows(documents: DataFrame, labels: DataFrame, sample: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct features and label of at most about ``sample`` reviewed documents."""
    labels = labels.where(F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, sample / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def features(batch: pa.RecordBatch) -> Iterator[dict]:
        for row, rows, hashes in _word_features(batch.column(1)):
            yield {"toxic": batch.column(0).slice(row, len(rows) - 1), "features": pa.array(
                [np.unique(hashes[:, a:b]).tobytes() for a, b in zip(rows[:-1], rows[1:], strict=True)],
                pa.binary())}

    found = map_batches(  # bounded: at most about `sample` rows
        documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select(F.col("toxic").cast("int"), "text"), "toxic int, features binary", features).toArrow()
    return ([np.frombuffer(value.as_buffer(), np.uint64) for value in found["features"]],
            found["toxic"].to_numpy().astype(float))


def train_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[np.ndarray, np.ndarray]:
    """Sorted feature hashes and their weights, the constant last."""
    rows, toxic = _training_rows(documents, labels, sample)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1.0)
    if not rows:
        return np.empty(0, np.uint64), np.array([np.log(share / (1 - share))])
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    keys, column = np.unique(np.concatenate(rows), return_inverse=True)
    bad = np.bincount(column, toxic[row], minlength=len(keys))
    seen = np.bincount(column, minlength=len(keys))
    # Log-likelihood ratio of a feature's own share of toxic documents against
    # the common one; with so many features only what chance hardly gives counts.
    own = np.clip(bad / seen, 1e-9, 1 - 1e-9)
    evidence = bad * np.log(own / share) + (seen - bad) * np.log((1 - own) / (1 - share))
    significant = evidence > np.log(len(keys)) + 2
    telling = np.flatnonzero(significant & (bad >= 0.9 * seen))
    votes = np.zeros((len(rows), 2 * VOTERS + 1), bool)
    voter = np.full(len(keys), -1)
    insults = np.isin(keys, next(_word_features(pa.array([INSULTS])))[2][0])
    voter[telling] = (mix(keys[telling]) % np.uint64(2 * VOTERS)).astype(int)
    voter[insults] = 2 * VOTERS
    fired = voter[column] >= 0
    votes[row[fired], voter[column][fired]] = True
    posterior = posterior_labels(votes, share)

    kept = np.sort(np.argsort(-evidence, kind="stable")[:min(_FEATURES, int(significant.sum()))])
    kept = np.union1d(kept, np.flatnonzero(insults))
    place = np.full(len(keys), -1)
    place[kept] = np.arange(len(kept))
    held = place[column] >= 0
    weights = fit_linear(row[held], place[column][held], np.ones(held.sum()), posterior, len(kept))
    # Stretch and shift the sums so that scores are probabilities of the reviewers' label.
    sums = np.bincount(row[held], weights[place[column][held]], minlength=len(rows)) + weights[-1]
    slope, shift = fit_linear(np.arange(len(rows)), np.zeros(len(rows), int), sums, toxic, 1)
    weights *= max(slope, 0.1)
    weights[-1] += shift
    return keys[kept], weights


def score_toxicity(documents: DataFrame, keys: np.ndarray, weights: np.ndarray) -> DataFrame:
    """``doc_id, score`` for every document; a text without words gets the constant's score."""
    bits = np.zeros(1 << 20, bool)
    bits[(keys >> np.uint64(44)).astype(np.int64)] = True

    def score(batch: pa.RecordBatch) -> Iterator[dict]:
        scores = np.empty(len(batch))
        for first, rows, hashes in _word_features(batch.column(1)):
            sums = np.full(len(rows) - 1, weights[-1])
            for kind in hashes:
                hit = np.flatnonzero(bits[(kind >> np.uint64(44)).astype(np.int64)])
                at = np.minimum(np.searchsorted(keys, kind[hit]), len(keys) - 1)
                hit, at = hit[keys[at] == kind[hit]], at[keys[at] == kind[hit]]
                row = np.searchsorted(rows, hit, "right") - 1
                pairs = np.unique(row * len(keys) + at)  # a feature counts once per text
                sums += np.bincount(pairs // max(1, len(keys)), weights[pairs % max(1, len(keys))],
                                    minlength=len(sums))
            scores[first:first + len(sums)] = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
        yield {"doc_id": batch.column(0), "score": scores}

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"), "doc_id long, score double", score)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def toxic_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``documents``.

    Only labels of documents that are not held out are used.  Null and empty
    texts get the score of a text without any known word.
    """
    keys, weights = train_toxicity(documents, labels.where(~held_out(F.col("doc_id"))))
    return score_toxicity(documents, keys, weights).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def toxic_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all stored documents, learned from the stored labels."""
    return toxic_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/labels.parquet"))


ship_by_value(__name__)
