"""License scans against plain phrase search, and altered notices."""

from __future__ import annotations

import random
import re

from filingscope.llm import licenses


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text: str | None) -> tuple:
    words, found = _words(text), []
    for label, phrase in licenses.PHRASES:
        phrase = phrase.split()
        found += [(i, label) for i in range(len(words)) if words[i:i + len(phrase)] == phrase]
    places = [i for i, _ in found]
    return (len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found})))


def test_phrases_equal_plain_search(spark):
    dice = random.Random(6)
    pieces = ["under the MIT license", "under the", "MIT License", "Apache License, Version 2.0", "apache license", "version 2",
              "CC BY-NC 4.0", "cc by", "nc", "é", "Üb", "cc-by_nc"]
    texts = [" ".join(dice.choices(pieces, k=dice.randint(1, 12))) for _ in range(200)]
    texts += [None, "", " \n", "cc by", "cc by nc " * 3000, "x " * 50_000 + "cc by nc"]
    rows = [(i // 2 if i else None, text, "clash", "clash") for i, text in enumerate(texts)]  # ids repeat
    found = licenses.scan_licenses(spark, spark.createDataFrame(
        rows, "doc_id long, text string, row string, label string").repartition(3)).collect()
    assert sorted(((r[0], *r[1:6]) for r in found), key=str) == sorted(
        ((i, *_expected(text)) for i, text, *_ in rows), key=str)
    assert all((r["score"] == 1) == bool(r["labels"]) and set(r["base_labels"].split(",")) - {""} <= set(r["labels"].split(","))
               for r in found if not r["labels"] or r["n_base"])


def test_altered_notices(spark):
    texts = {
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License.": "apache-2",
        "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"software\"), to deal in the software without restriction": "mit",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "This work is licensed under the GNU General Public License, version 3.": "gpl",
        "the following conditions are met by the source and binary forms of this file": "",
        "A license to fish is granted free of charge to any person.": "",
    }
    rows = [(i, f"Some words before. {text} And some after.") for i, text in enumerate(texts)]
    found = licenses.scan_licenses(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["labels"] for r in found} == dict(enumerate(texts.values()))
    assert all((r["score"] >= licenses.ALTERED) == bool(r["labels"]) for r in found)


def test_no_documents(spark):
    assert licenses.scan_licenses(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
