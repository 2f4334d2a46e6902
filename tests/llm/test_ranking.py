"""Ranked search against scoring every document, and against its reference SQL."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from math import floor, log

import duckdb
import pytest

from filingscope.llm import ranking
from tests.conftest import data_root


def _terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _brute_force(documents: list[tuple], queries: list[tuple], top: int) -> list[tuple]:
    counts = [(i, Counter(_terms(text))) for i, text, *_ in documents if i is not None]
    size, total = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    seen = Counter(word for _, c in counts for word in c)
    found = []
    for item, text, *_ in queries:
        scored = []
        for i, held in counts:
            usual = 10 + 90 * sum(held.values()) * size // total
            score = sum(floor(1000 * log((2 * size + 2) / (2 * seen[w] + 1))) * (10 ** 9 * held[w] // (1000 * held[w] + 8 * usual))
                        for w in set(_terms(text)) if w in held)
            if score > 0:
                scored.append((-score, i))
        found += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scored)[:top], 1)]
    return sorted(found, key=str)


def test_ranks_equal_scoring_everything(spark, monkeypatch):
    monkeypatch.setattr(ranking, "QUERY_WORDS", 60)  # several passes
    monkeypatch.setattr(ranking, "BUCKET", 16)
    dice = random.Random(4)
    words = ["".join(dice.choices("abcdé7ß", k=dice.randint(1, 5))) for _ in range(80)]
    prose = lambda n: dice.choice([" ", "-", "\n"]).join(dice.choices(words, k=n))
    documents = [(i, prose(dice.randint(1, 60)), "clash", "clash") for i in range(150)]
    documents += [(i, documents[3][1].upper(), None, None) for i in range(150, 170)]  # copies tie
    documents += [(170, None, None, None), (171, "", None, None), (172, " ?! ", None, None), (None, prose(5), None, None),
                  (173, prose(20_000), None, None)]
    queries = [(i, prose(12), "clash") for i in range(12)] + [(3, documents[3][1], None), (20, None, None), (21, "...", None),
                                                              (22, "nowhere", None), (None, prose(3), None)]
    found = ranking.rank_documents(spark, spark.createDataFrame(documents, "doc_id long, text string, length string, n string")
                                   .repartition(3), spark.createDataFrame(queries, "item_id long, text string, word string"), 5)
    assert sorted(map(tuple, found.collect()), key=str) == _brute_force(documents, queries, 5)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "one two")], "doc_id long, item_id long, text string")
    for documents, queries in ((none, none), (some, none), (none, some)):
        assert ranking.rank_documents(spark, documents, queries).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_documents_match_reference_sql(spark, folder):
    tables = os.path.join(data_root(), folder)
    with duckdb.connect() as db:
        for name in ("documents", "benchmark"):
            db.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables}/{name}.parquet')")
        expected = sorted(db.execute(ranking.RANKED_DOCUMENTS_SQL).fetchall())
    assert sorted(map(tuple, ranking.ranked_documents_job(spark, tables).collect())) == expected
