"""Hard negatives against scoring every anchor with every row."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from filingscope.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string, planes string"


def _rows(seed: int, components: int) -> list[tuple]:
    """Random vectors with ties, repeated rows and repeated ids, and rows that take no part."""
    dice = random.Random(seed)
    rows = [(i, [dice.choice([-1.0, -0.3, 0.0, 0.25, 0.5, 0.9]) for _ in range(components)], dice.randrange(3), "clash", "clash")
            for i in range(150)]
    rows += [rows[10], rows[10], (20, rows[7][1], 1, None, None), (151, rows[3][1][:2], 0, None, None)]
    odd = [None, [], [None] * components, [math.nan] * components, [math.inf] * components]
    return rows + [(200 + i, vector, 1, None, None) for i, vector in enumerate(odd)] + [(210, rows[0][1], None, None, None)]


def _brute_force(rows: list[tuple], is_anchor, positives: int, count: int) -> list[tuple]:
    usable = [(i, [math.floor(256 * x) for x in np.float32(v).astype(float)], label) for i, v, label, *_ in rows
              if v and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for at, (anchor, vector, label) in enumerate(usable):
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, other)), i, kind)
                        for j, (i, other, kind) in enumerate(usable) if j != at)
        for negative, positive, _ in [s for s in scored if s[2] == label][:positives]:
            near = [s for s in scored if s[2] != label and 30 * -negative <= 100 * -s[0] <= 90 * -negative]
            found += [(anchor, positive, rank, i, -negative, -s) for rank, (s, i, _) in enumerate(near[:count], 1)]
    return sorted(found)


@pytest.mark.parametrize("components, table_bytes", [(5, 64 << 20), (16, 1 << 16)])
def test_hard_negatives_equal_scoring_everything(spark, components, table_bytes):
    rows = _rows(components, components)
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = negatives.hard_negatives(spark, vectors, F.col("vec_id") % 10 == 0, 3, 4, table_bytes=table_bytes)
    assert sorted(map(tuple, found.collect())) == _brute_force(rows, lambda i: i % 10 == 0, 3, 4)


def test_lookups_give_inner_products():
    dice = np.random.default_rng(1)
    rows, anchors = dice.integers(-500, 500, (40, 24)), dice.integers(-500, 500, (7, 24))
    packed = negatives.pack_planes(rows, 10)
    assert (negatives.unpack_planes(packed) == rows).all()
    assert (negatives.scores(negatives.subset_sums(anchors), packed) == rows @ anchors.T).all()


def test_without_rows_or_anchors(spark):
    vectors = spark.createDataFrame(_rows(1, 5), SCHEMA)
    assert negatives.hard_negatives(spark, vectors.limit(0), F.lit(True)).count() == 0
    assert negatives.hard_negatives(spark, vectors, F.lit(False)).count() == 0


def test_scores_beyond_64_bits_are_refused(spark):
    vectors = spark.createDataFrame([(0, [1e12], 1), (1, [1.0], 1)], "vec_id long, embedding array<double>, label int")
    with pytest.raises(ValueError, match="64 bits"):
        negatives.hard_negatives(spark, vectors, F.lit(True))
