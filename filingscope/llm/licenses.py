"""Find license texts in documents by voting on diagonals.

Every run of three words in a document is joined with the places of the same
three words in the templates.  A template that stands in a text at word s gives
one vote per run, all with the same difference between the two places: a
diagonal.

1. Votes are counted per text, template and diagonal.  A diagonal with a vote
   from every run of the template holds the template word for word.
2. Where words were added, left out or changed, the votes lie on neighbouring
   diagonals.  These are merged, and the merged span is verified: it counts if
   it holds most of the template's words and little else.
3. Of altered spans that overlap, only the best stays, as licenses of one family
   share most of their words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filingscope.llm.texthash import NOT_ALPHANUMERIC, blocks, mix, prefix_sums, span_hashes, word_spans
from filingscope.llm.workers import in_steps, map_batches
from filingscope.session import scratch_dir
from filingscope.tasks import ship_by_value

RUN = 3                # words per run
SHIFT = 4              # neighbouring diagonals are at most so many words apart
ALTERED = 0.8          # share of template and span that must agree
ALTERED_WORDS = 8      # shorter templates count only word for word
_FILTER_BITS = 20


class Template(NamedTuple):
    label: str
    text: str


# Phrases that name a license.
PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)

# Wording of the notices that the licenses themselves ask for.
NOTICES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                    "associated documentation files, to deal in the Software without restriction"),
    Template("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in "
                         "compliance with the License"),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                    "provided that the following conditions are met"),
    Template("gpl", "licensed under the GNU General Public License"),
    Template("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as "
                    "published by the Free Software Foundation"),
    Template("lgpl", "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
                     "License as published by the Free Software Foundation"),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    Template("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    Template("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    Template("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
)


def _runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per block of texts: first row, words per row, and (row, place, hash) of each run of words."""
    factors = mix(np.arange(1, RUN + 1, dtype=np.uint64)) | np.uint64(1)
    for row, offsets, data in blocks(texts):
        starts, stops, rows = word_spans(data, offsets, NOT_ALPHANUMERIC)
        words = span_hashes(prefix_sums(data, lower=True), starts, stops)
        counts = np.diff(rows)
        owner = np.repeat(np.arange(len(counts)), counts)
        first = np.flatnonzero(np.arange(len(words)) + RUN <= rows[1:][owner])
        hashes = np.zeros(len(first), np.uint64)
        for i in range(RUN):
            hashes += words[first + i] * factors[i]
        yield row, counts, owner[first], first - rows[:-1][owner[first]], mix(hashes)


def _template_runs(spark: SparkSession, templates: list[Template]) -> tuple[DataFrame, np.ndarray]:
    """``run, template, at, words``, and the hashes of all runs."""
    found = []
    for first, counts, owner, place, hashes in _runs(pa.array([t.text for t in templates])):
        if counts.min() < RUN:
            raise ValueError(f"A template needs at least {RUN} words")
        found.append((hashes.view(np.int64), owner + first, place, counts[owner]))
    columns = [np.concatenate(part) for part in zip(*found, strict=True)]
    table = pa.table(dict(zip(("run", "template", "at", "words"), columns, strict=True)))
    return spark.createDataFrame(table), columns[0].view(np.uint64)


def _stored_runs(spark: SparkSession, documents: DataFrame, wanted: np.ndarray, folder: str) -> DataFrame:
    """``row, doc_id, n_words, runs``: of all runs of a text, those whose hash may be in ``wanted``."""
    def split(batch: pa.RecordBatch) -> Iterator[dict]:
        likely = np.zeros(1 << _FILTER_BITS, bool)
        likely[wanted >> np.uint64(64 - _FILTER_BITS)] = True
        for first, counts, owner, place, hashes in _runs(batch.column(2)):
            held = np.flatnonzero(likely[hashes >> np.uint64(64 - _FILTER_BITS)])
            ends = np.append(0, np.cumsum(np.bincount(owner[held], minlength=len(counts))))
            runs = pa.StructArray.from_arrays([pa.array(place[held]), pa.array(hashes[held].view(np.int64))],
                                              ["place", "run"])
            yield {"row": batch.column(0).slice(first, len(counts)), "doc_id": batch.column(1).slice(first, len(counts)),
                   "n_words": counts, "runs": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs)}

    # Numbered before they are stored: ids may repeat.
    map_batches(documents.select(F.monotonically_increasing_id(), F.col("doc_id").cast("long"), "text"),
                "row long, doc_id long, n_words long, runs array<struct<place: long, run: long>>",
                split).write.parquet(f"{folder}/runs")
    return spark.read.parquet(f"{folder}/runs")


def _spans(stored: DataFrame, template_runs: DataFrame) -> DataFrame:
    """``row, template, start, stop, score``: where templates stand, word for word (score 1) or altered."""
    runs = stored.select("row", F.explode("runs").alias("found")).select("row", "found.place", "found.run")
    votes = runs.join(F.broadcast(template_runs), "run")  # a few hundred rows
    diagonals = votes.groupBy("row", "template", "words", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.sort_array(F.collect_list("at")).alias("runs"))  # at most the template's words
    whole = F.size("runs") == F.col("words") - (RUN - 1)
    exact = diagonals.where(whole).select("row", "template", F.col("diagonal").alias("start"),
                                          (F.col("diagonal") + F.col("words")).alias("stop"), F.lit(1.0).alias("score"))

    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > SHIFT
    merged = (diagonals.where(~whole & (F.col("words") >= ALTERED_WORDS))
              .withColumn("group", F.sum(F.coalesce(apart, F.lit(False)).cast("int")).over(along))
              .groupBy("row", "template", "words", "group").agg(
                  F.array_distinct(F.flatten(F.collect_list(F.flatten(F.transform("runs", lambda at: F.sequence(
                      at, at + RUN - 1)))))).alias("held"),
                  F.min(F.col("diagonal") + F.element_at("runs", 1)).alias("start"),
                  F.max(F.col("diagonal") + F.element_at("runs", -1) + RUN).alias("stop")))
    score = F.size("held") / F.greatest("words", F.col("stop") - F.col("start"))
    altered = merged.select("row", "template", "start", "stop", score.alias("score")).where(F.col("score") >= ALTERED)
    return exact.unionByName(altered)


def _best_of_overlapping(spans: DataFrame, phrases: int) -> DataFrame:
    """All phrases; of notices, the best one (the longest, if several are equal) where they overlap."""
    notices = spans.where(F.col("template") >= phrases)
    before = Window.partitionBy("row").orderBy("start", "stop", "template").rowsBetween(Window.unboundedPreceding, -1)
    order = Window.partitionBy("row").orderBy("start", "stop", "template")
    grouped = (notices.withColumn("apart", F.coalesce(F.col("start") >= F.max("stop").over(before), F.lit(False)))
               .withColumn("group", F.sum(F.col("apart").cast("int")).over(order)))
    best = grouped.groupBy("row", "group").agg(F.max(F.struct(
        "score", (F.col("stop") - F.col("start")).alias("length"), "template", "start", "stop")).alias("best"))
    return spans.where(F.col("template") < phrases).unionByName(
        best.select("row", "best.template", "best.start", "best.stop", "best.score"))


def find_licenses(spark: SparkSession, documents: DataFrame, phrases: tuple[Template, ...] = PHRASES,
                  notices: tuple[Template, ...] = NOTICES) -> tuple[DataFrame, DataFrame]:
    """The licenses that stand in each text of ``documents(doc_id, text)``.

    Returns the texts, ``row, doc_id, n_words``, and the spans found in them,
    ``row, label, phrase, start, stop, score`` in words from 0.  ``row`` numbers
    the rows, whose ids may be null or repeat.  Phrases count word for word,
    wherever they stand; notices may be altered.  Words are runs of letters,
    digits and non-ASCII characters; case does not matter.  A null text has none.
    """
    folder = scratch_dir(spark, "licenses")
    templates = [*phrases, *notices]
    with in_steps(spark):
        template_runs, wanted = _template_runs(spark, templates)
        stored = _stored_runs(spark, documents, wanted, folder)
        _best_of_overlapping(_spans(stored, template_runs), len(phrases)).write.parquet(f"{folder}/spans")
    label = F.element_at(F.array(*[F.lit(t.label) for t in templates]), (F.col("template") + 1).cast("int"))
    return stored.drop("runs"), spark.read.parquet(f"{folder}/spans").select(
        "row", label.alias("label"), (F.col("template") < len(phrases)).alias("phrase"), "start", "stop", "score")


def scan_licenses(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id, n_words, n_base, first_word, last_word,
    base_labels, labels, score``.

    ``n_base`` counts the places of license phrases, of which ``first_word`` and
    ``last_word`` are the first and last start.  ``labels`` adds the notices' to
    ``base_labels``, the phrases'.  ``score`` is that of the surest span, else 0.
    """
    texts, spans = find_licenses(spark, documents)
    start = F.when(F.col("phrase"), F.col("start"))
    joined = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    found = spans.groupBy("row").agg(
        F.count(start).alias("n_base"), F.min(start).alias("first_word"), F.max(start).alias("last_word"),
        joined(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"), joined(F.col("label")).alias("labels"),
        F.max("score").alias("score"))
    return texts.join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("base_labels", "labels")],
        F.coalesce("score", F.lit(0.0)).alias("score"))


def licensed_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses named in each stored document."""
    return scan_licenses(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"))


ship_by_value(__name__)
