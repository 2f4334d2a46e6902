"""Mine hard negatives: rows of other labels that score nearly as high as positives.

Scores are exact integer inner products, computed by table lookups (the method
of the Four Russians).  Components are integers, stored as bit planes: plane p
holds bit p of every component, eight components to a byte.  For each anchor and
each group of eight components, a table gives the sum of the anchor's components
for all 256 subsets.  A row's score is then one lookup per plane and group,
doubled and added from the highest plane down.

Anchors are taken in blocks of bounded size, each compared with all rows where
these are stored.  A block is first compared with the rows of its own labels,
which gives the positives, and then with the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingscope.llm.best import LEAST, BestRows
from filingscope.llm.workers import in_steps, map_batches
from filingscope.session import scratch_dir
from filingscope.tasks import ship_by_value

SCALE = 256               # components are kept in steps of 1/256
POSITIVES, NEGATIVES = 5, 10
FROM_PERCENT, TO_PERCENT = 30, 90  # of the positive's score
TABLE_BYTES = 64 << 20    # of all lookup tables of a block of anchors
SPLIT_BYTES = 8 << 20     # of stored rows that a task compares with a block of anchors
_ANCHORS, _ROWS = 256, 1024  # scored at once, so that tables and scores stay in the cache


def whole_components(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, label, parts``: the components as floor(scale * x).

    Rows with a null label or vector, or with any null or non-finite component,
    are left out; so are vectors without components.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    values = F.col("embedding").cast("array<double>")
    return (vectors.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("embedding") > 0))
            .where(F.forall(values, finite))
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                    F.transform(values, lambda x: F.floor(x * F.lit(float(scale))).cast("long")).alias("parts")))


def pack_planes(parts: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes of ``parts[row, component]``, in two's complement: ``[row, plane, group]`` bytes."""
    bits = (parts[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")


def unpack_planes(packed: np.ndarray) -> np.ndarray:
    """The components from their bit planes; missing ones up to a multiple of eight are 0."""
    bits = np.unpackbits(packed, axis=2, bitorder="little").astype(np.int64)
    factors = 1 << np.arange(packed.shape[1], dtype=np.int64)
    factors[-1] *= -1
    return np.einsum("rpc,p->rc", bits, factors)


def subset_sums(anchors: np.ndarray, kind: type = np.int64) -> np.ndarray:
    """``[group, subset, anchor]``: sums of the anchors' components in each subset of eight."""
    groups = anchors.shape[1] // 8
    tables = np.zeros((groups, 256, len(anchors)), kind)
    for i in range(8):
        tables[:, 1 << i:2 << i] = tables[:, :1 << i] + anchors[:, i::8].T[:, None, :]
    return tables


def scores(tables: np.ndarray, packed: np.ndarray) -> np.ndarray:
    """``[row, anchor]``: inner products of the rows' bit planes with the tables' anchors."""
    total = np.zeros((len(packed), tables.shape[2]), tables.dtype)
    part = np.empty_like(total)
    for plane in range(packed.shape[1] - 1, -1, -1):
        total += total
        for group in range(len(tables)):
            np.take(tables[group], packed[:, plane, group], axis=0, out=part, mode="clip")
            if plane == packed.shape[1] - 1:  # the sign
                total -= part
            else:
                total += part
    return total


def _packed_rows(batch: pa.RecordBatch, planes: int) -> np.ndarray:
    data = batch.column("planes").cast(pa.large_binary())
    if not len(data):
        return np.empty((0, planes, 1), np.uint8)
    return np.frombuffer(b"".join(data.to_pylist()), np.uint8).reshape(len(data), planes, -1)


def _stored_planes(spark: SparkSession, rows: DataFrame, folder: str) -> tuple[DataFrame, int, type] | None:
    """``row, vec_id, label, planes`` of all rows, the number of planes, and the type that holds every score."""
    least, most, size = rows.agg(F.min(F.array_min("parts")), F.max(F.array_max("parts")), F.max(F.size("parts"))).first()
    if size is None:
        return None
    planes = max(most.bit_length(), (~least).bit_length() if least < 0 else 0) + 1
    reach = size * 4 ** planes
    if reach >= -LEAST // 100:
        raise ValueError(f"Scores of components from {least} to {most} can exceed 64 bits")
    width = -(-size // 8) * 8

    def pack(batch: pa.RecordBatch) -> Iterator[dict]:
        lists = batch.column(3)
        lengths = np.diff(lists.offsets.to_numpy())
        parts = np.zeros((len(batch), width), np.int64)
        parts[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy()
        yield {"row": batch.column(0), "vec_id": batch.column(1), "label": batch.column(2),
               "planes": pa.array([p.tobytes() for p in pack_planes(parts, planes)], pa.binary())}

    # Numbered before they are stored, so that equal rows can be told apart.
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "vec_id", "label", "parts")
    map_batches(numbered, "row long, vec_id long, label long, planes binary", pack).write.parquet(f"{folder}/rows")
    return spark.read.parquet(f"{folder}/rows"), planes, np.int32 if reach < 1 << 31 else np.int64


def _search(stored: DataFrame, planes: int, kind: type, sent: Broadcast, top: int) -> DataFrame:
    """The best rows of each task: ``anchor, positive, score, vec_id``.

    ``sent`` holds a block of anchors and windows.  Without windows, other rows
    of the anchor's own label are meant.  Else rows of other labels whose score
    lies in ``windows[anchor, positive] = (least, most)``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, spans = sent.value
        labels, own = asked["label"], asked["row"]  # sorted by label, then row
        slots = 1 if spans is None else spans.shape[1]
        best = BestRows(len(labels) * slots, top)
        tables = [subset_sums(asked["parts"][at:at + _ANCHORS], kind) for at in range(0, len(labels), _ANCHORS)]
        for batch in batches:
            packed = _packed_rows(batch, planes)
            ids, label, row = (batch.column(name).to_numpy() for name in ("vec_id", "label", "row"))
            if spans is None:
                parts = [np.flatnonzero(label == value) for value in np.unique(label)]
            else:
                parts = [np.arange(len(label))]
            for part in parts:
                for start in range(0, len(part), _ROWS):
                    some = part[start:start + _ROWS]
                    for block, table in enumerate(tables):
                        first = block * _ANCHORS
                        stop = min(first + _ANCHORS, len(labels))
                        if spans is None:  # only anchors of this label
                            inside = np.searchsorted(labels[first:stop], [label[some[0]], label[some[0]] + 1])
                            table, first, stop = table[:, :, inside[0]:inside[1]], first + inside[0], first + inside[1]
                        if first == stop:
                            continue
                        found = scores(np.ascontiguousarray(table) if spans is None else table, packed[some])
                        same = (row[some][:, None] == own[first:stop]) if spans is None else (
                            label[some][:, None] == labels[first:stop])
                        for slot in range(slots):
                            least = best.least[slot::slots][first:stop]
                            if spans is None:
                                chosen = ~same & (found >= least)
                            else:
                                window = spans[first:stop, slot]
                                chosen = ~same & (found >= np.maximum(least, window[:, 0])) & (found <= window[:, 1])
                            which, anchor = np.nonzero(chosen)
                            best.add((anchor + first) * slots + slot, found[which, anchor].astype(np.int64),
                                     ids[some[which]])
        question, score, vec_id = best.found()
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (question // slots, question % slots, score, vec_id)],
            ["anchor", "positive", "score", "vec_id"])

    return stored.mapInArrow(run, "anchor long, positive long, score long, vec_id long")


def _best(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("anchor", "positive").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def hard_negatives(spark: SparkSession, vectors: DataFrame, anchors: Column, positives: int = POSITIVES,
                   negatives: int = NEGATIVES, from_percent: int = FROM_PERCENT, to_percent: int = TO_PERCENT,
                   table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; ``anchors`` is a condition on
    ``vec_id`` and ``label``.  An anchor's positives are the ``positives`` other
    rows of its label that score highest; for each, the ``negatives`` rows of
    other labels follow that score highest within the given percentages of the
    positive's score.  Equal scores go by the smaller id.  Repeated rows count
    as often as they occur, also as anchors.  See `whole_components` for rows
    that take no part; shorter vectors count as filled up with zeros.
    """
    folder = scratch_dir(spark, "negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    with in_steps(spark, SPLIT_BYTES):
        index = _stored_planes(spark, whole_components(vectors), folder)
        if index is None:
            return spark.createDataFrame([], schema)
        stored, planes, kind = index
        chosen = stored.where(anchors)
        count, width = chosen.count(), chosen.select(F.octet_length("planes")).first()
        if not count:
            return spark.createDataFrame([], schema)
        blocks = -(-count * (width[0] // planes * 256 * np.dtype(kind).itemsize) // table_bytes)
        for i in range(blocks):
            table = chosen.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == i).orderBy("label", "row").toArrow()
            if not len(table):
                continue
            batch = table.combine_chunks().to_batches()[0]  # at most about table_bytes / 2048 rows
            block = {name: batch.column(name).to_numpy() for name in ("row", "vec_id", "label")}
            block["parts"] = unpack_planes(_packed_rows(batch, planes))
            sent = spark.sparkContext.broadcast((block, None))
            best = _best(_search(stored, planes, kind, sent, positives), positives).toArrow()
            sent.destroy()
            anchor, rank = best["anchor"].to_numpy(), best["rank"].to_numpy() - 1
            score, ids = (np.zeros((len(batch), positives), np.int64) for _ in range(2))
            score[anchor, rank], ids[anchor, rank] = best["score"].to_numpy(), best["vec_id"].to_numpy()
            windows = np.stack((-(-from_percent * score // 100), to_percent * score // 100), axis=2)
            absent = np.ones_like(score, bool)
            absent[anchor, rank] = False
            windows[absent] = 1, 0  # holds no score
            sent = spark.sparkContext.broadcast((block, windows))
            found = _best(_search(stored, planes, kind, sent, negatives), negatives)
            places = np.arange(score.size)
            pairs = spark.createDataFrame(pa.table({
                "anchor": places // positives, "positive": places % positives,
                "anchor_id": np.repeat(block["vec_id"], positives), "positive_id": ids.ravel(),
                "positive_score": score.ravel()}))
            (found.join(F.broadcast(pairs), ["anchor", "positive"])
             .select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("vec_id").alias("negative_id"),
                     "positive_score", F.col("score").alias("negative_score"))
             .write.parquet(f"{folder}/found/block={i}"))
            sent.destroy()
    return spark.read.schema(schema).parquet(f"{folder}/found").drop("block")


ship_by_value(__name__)
