"""Remove long passages that occur more than once, in one text or in several.

The texts' bytes are indexed by a family of suffix arrays.  Documents come in
batches; each batch gets a sorted array of its suffixes, which is merge-scanned
against the arrays already there to find what both contain.  Before a further
batch, arrays of equal size are merged, so there are only logarithmically many.

Only some suffixes are needed.  Every window of ``length`` bytes picks, by
hash, one of its k-byte strings, so equal windows pick the same one.  An entry
stands for a run of neighbouring windows with the same pick: the hash of the
picked string, by which the arrays are sorted, and the hash of all the run's
bytes.  Two runs with the same bytes repeat as a whole.  Where runs only share
the picked string, their windows are compared one by one.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingscope.llm.texthash import blocks, prefix_sums, span_hashes
from filingscope.llm.workers import in_steps, map_batches, shared_rows
from filingscope.session import scratch_dir
from filingscope.tasks import ship_by_value

LENGTH = 400
BATCH_ROWS = 100_000  # an index of up to so many documents takes two batches
_SEGMENT = 1 << 23    # longer texts are indexed in overlapping segments of so many bytes
_PLACE = np.uint64((1 << 24) - 1)
_ENTRY = "pick long, bytes long, text_key long, start long, windows long"


def text_key(text: Column) -> Column:
    """Names a text by its content, so copies share what is found about them."""
    return F.xxhash64(F.coalesce(text, F.lit("")))


def _segments(texts: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, place in the text, offsets, bytes): every window lies in exactly one segment."""
    for row, offsets, data in blocks(texts):
        if len(data) <= _SEGMENT:
            yield row, 0, offsets, data
            continue
        for place in range(0, len(data) - length + 1, _SEGMENT):
            part = data[place:place + _SEGMENT + length - 1]
            yield row, place, np.array([0, len(part)]), part


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Pick, hash of the bytes, row, first window and number of windows of each run."""
    size = max(1, length * 5 // 8)
    width = length - size + 1
    windows = len(data) - length + 1
    rows = np.flatnonzero(np.diff(offsets) >= length)
    if not len(rows):
        return (np.empty(0, np.uint64),) * 2 + (np.empty(0, np.int64),) * 3
    sums = prefix_sums(data)
    every = np.arange(len(data) - size + 1)
    strings = span_hashes(sums, every, every + size)
    # Sliding minimum over `width` strings: the leftmost of the smallest hashes.
    ranked = (strings & ~_PLACE) | every.astype(np.uint64)
    parts = np.append(ranked, np.full(-len(ranked) % width, ~np.uint64(0))).reshape(-1, width)
    ahead = np.minimum.accumulate(parts, axis=1).ravel()[width - 1:width - 1 + windows]
    behind = np.minimum.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()[:windows]
    picked = (np.minimum(ahead, behind) & _PLACE).astype(np.int64)
    firsts, stops = offsets[rows], offsets[rows + 1] - length + 1
    new = np.append(True, picked[1:] != picked[:-1])
    new[firsts] = True
    starts = np.flatnonzero(new)
    owner = np.searchsorted(firsts, starts, "right") - 1
    inside = (owner >= 0) & (starts < stops[owner])
    ends = np.minimum(np.append(starts[1:], windows), stops[owner])[inside]
    starts, owner = starts[inside], owner[inside]
    return (strings[picked[starts]], span_hashes(sums, starts, ends - 1 + length), rows[owner],
            starts - firsts[owner], ends - starts)


def suffix_entries(texts: DataFrame, length: int) -> DataFrame:
    """The index entries of ``texts(text_key, text)``."""
    def entries(batch: pa.RecordBatch) -> Iterator[dict]:
        for first, place, offsets, data in _segments(batch.column(1), length):
            pick, whole, row, start, windows = _runs(data, offsets, length)
            yield {"pick": pick.view(np.int64), "bytes": whole.view(np.int64),
                   "text_key": batch.column(0).take(pa.array(row + first)), "start": start + place,
                   "windows": windows}

    return map_batches(texts, _ENTRY, entries)


class SuffixFamily:
    """Sorted suffix arrays of all batches so far, as tables in the warehouse.

    Tables are bucketed and sorted by pick, so scanning one against another
    moves no data.  ``close``, or the end of a ``with`` block, drops them.
    """

    def __init__(self, spark: SparkSession, length: int) -> None:
        self._spark, self._length = spark, length
        self._buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._levels: list[tuple[int, str]] = []  # (batches held, table)

    def _store(self, entries: DataFrame) -> str:
        name = f"suffixes_{uuid.uuid4().hex}"
        (entries.repartition(self._buckets, "pick").write.bucketBy(self._buckets, "pick").sortBy("pick")
         .saveAsTable(name))
        return name

    def _merge_equal(self) -> None:
        while len(self._levels) > 1 and self._levels[-1][0] == self._levels[-2][0]:
            (size, left), (_, right) = self._levels[-2:]
            merged = self._store(self._spark.table(left).unionByName(self._spark.table(right)))
            self._levels[-2:] = [(2 * size, merged)]
            self._drop(left, right)

    def add(self, texts: DataFrame) -> DataFrame:
        """Index a batch; returns the entries, old and new, whose pick it shares."""
        self._merge_equal()
        name = self._store(suffix_entries(texts, self._length))
        new = self._spark.table(name)
        within = new.groupBy("pick").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
        found = new.join(within, "pick", "left_semi")
        for _, level in self._levels:
            old = self._spark.table(level)
            found = found.unionByName(new.join(old, "pick", "left_semi")).unionByName(old.join(new, "pick", "left_semi"))
        self._levels.append((1, name))
        return found

    def _drop(self, *names: str) -> None:
        for name in names:
            self._spark.sql(f"DROP TABLE {name}")

    def __enter__(self) -> SuffixFamily:
        return self

    def __exit__(self, *error: object) -> None:
        self.close()

    def close(self) -> None:
        self._drop(*[name for _, name in self._levels])
        self._levels = []


def _finish(text: bytes, covers: list, length: int) -> tuple[int, int, bytes]:
    """Bytes removed, runs removed and the bytes left, given [first window, windows] pairs."""
    pieces, free, removed, spans, end = [], 0, 0, 0, -1
    for start, windows in sorted(covers):
        stop = start + windows + length - 1
        if start > end:
            pieces.append(text[free:start])
            spans += 1
            removed += stop - start
        elif stop > end:
            removed += stop - end
        end = free = max(end, stop)
    return removed, spans, b"".join([*pieces, text[free:]])


def batches_for(rows: int) -> int:
    """Batches for so many documents: another one each time their number quadruples.

    Every batch reads the texts again, so their number must grow slowly.
    """
    return 2 + ((rows // BATCH_ROWS).bit_length() + 1) // 2


def _marked_texts(spark: SparkSession, documents: DataFrame, length: int, batches: int) -> DataFrame:
    """``doc_id, text_key, text`` with the runs that repeat as a ``whole`` and
    those that are ``open``, both as [first window, windows]."""
    folder = scratch_dir(spark, "repeats")
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "text_key", text_key(F.col("text")))
    with SuffixFamily(spark, length) as family:
        for i in range(batches):
            part = texts.where(F.pmod("text_key", F.lit(batches)) == i).select("text_key", "text")
            family.add(part).write.parquet(f"{folder}/found/batch={i}")
    found = spark.read.parquet(f"{folder}/found").drop("batch").distinct()

    kinds = found.groupBy("pick", "bytes").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("text_key", "start")).alias("example"))
    mixed = kinds.groupBy("pick").agg((F.count(F.lit(1)) > 1).alias("mixed"))
    kinds = kinds.join(mixed, "pick")
    run = F.array("start", "windows")
    copies = texts.groupBy("text_key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    marks = (found.join(kinds, ["pick", "bytes"])
             .select("text_key", F.when(F.col("n") > 1, run).alias("whole"),
                     F.when(F.col("mixed") & (F.col("example") == F.struct("text_key", "start")), run).alias("open"),
                     F.lit(False).alias("copied"))
             .unionByName(copies.select("text_key", F.lit(None).cast("array<long>").alias("whole"),
                                        F.lit(None).cast("array<long>").alias("open"), F.lit(True).alias("copied")))
             .groupBy("text_key").agg(F.collect_list("whole").alias("whole"), F.collect_list("open").alias("open"),
                                      F.max("copied").alias("copied")))
    texts.join(marks, "text_key", "left").select(
        "doc_id", "text_key", "text", F.when(F.col("copied"), F.when(
            F.octet_length("text") >= length, F.array(F.array(F.lit(0).cast("long"), (
                F.octet_length("text") - length + 1).cast("long")))).otherwise(F.array())).otherwise(F.col("whole"))
        .alias("whole"), "open").write.option("compression", "zstd").parquet(f"{folder}/marked")
    return spark.read.parquet(f"{folder}/marked")


def repeated_passages(spark: SparkSession, documents: DataFrame, length: int = LENGTH,
                      batches: int | None = None) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts elsewhere.

    Returns per row of ``documents``: ``doc_id, n_bytes, n_removed, n_spans,
    kept_sha256`` and the remaining bytes ``kept``.  Strings are judged on the
    input, lie within one text and may overlap; a removed passage is removed
    everywhere.  A null text counts as empty.  Unless given, the number of
    ``batches`` in which texts are indexed follows that of the documents.
    """
    batches = batches or batches_for(documents.count())
    with in_steps(spark):
        marked = _marked_texts(spark, documents, length, batches)

    def windows(batch: pa.RecordBatch) -> Iterator[dict]:
        runs = batch.column(2).to_pylist()
        for first, place, offsets, data in _segments(batch.column(1), length):
            sums, starts, rows = prefix_sums(data), [], []
            for row in range(len(offsets) - 1):
                for start, count in runs[first + row]:
                    at = np.arange(max(start, place), min(start + count, place + _SEGMENT)) - place + offsets[row]
                    starts.append(at)
                    rows.append(np.full(len(at), row))
            if starts:
                starts, rows = np.concatenate(starts), np.concatenate(rows)
                yield {"window": span_hashes(sums, starts, starts + length).view(np.int64),
                       "place": starts - offsets[rows] + place,
                       "text_key": batch.column(0).take(pa.array(rows + first))}

    unsure = marked.where(F.size("open") > 0)
    again = shared_rows(map_batches(
        unsure.select("text_key", "text", "open"), "window long, place long, text_key long", windows)
        .select("window", F.xxhash64("text_key", "place").alias("where"), "text_key", "place"))
    more = again.groupBy("text_key").agg(F.collect_set("place").alias("places"))

    def finish(batch: pa.RecordBatch) -> Iterator[dict]:
        rows = []
        for text, whole, places in zip(*[c.to_pylist() for c in batch.columns[1:]], strict=True):
            text = text.encode()
            rows.append((len(text), *_finish(text, [*(whole or ()), *([p, 1] for p in places or ())], length)))
        size, removed, spans, kept = zip(*rows, strict=True) if rows else ((),) * 4
        yield {"doc_id": batch.column(0), "n_bytes": pa.array(size, pa.int64()),
               "n_removed": pa.array(removed, pa.int64()), "n_spans": pa.array(spans, pa.int64()),
               "kept_sha256": pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()),
               "kept": pa.array(kept, pa.binary())}

    none = F.lit(None).cast("array<long>").alias("places")
    ready = (marked.where(F.coalesce(F.size("open"), F.lit(0)) <= 0).select("doc_id", "text", "whole", none)
             .unionByName(unsure.join(more, "text_key", "left").select("doc_id", "text", "whole", "places")))
    return map_batches(ready, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary",
                       finish)


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages of 400 bytes takes from each stored document.

    ``kept_text`` is what remains; a character cut in two shows as a replacement mark.
    """
    found = repeated_passages(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.withColumn("kept_text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


ship_by_value(__name__)
