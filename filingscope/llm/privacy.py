"""Find and remove personal data, and words that give it away.

Addresses, numbers and the like are found by their form.  Some ordinary words
reveal them as well: a nickname or project name that stands next to one
person's address, and hardly anywhere else, tells who is meant.  How much a
term t reveals of an entity e is measured over the whole corpus as the
pointwise mutual information of both over the information content of e:

    log(P(e, t) / (P(e) P(t))) / -log P(e)

1 means that t occurs only next to e.  Terms above one threshold are removed,
terms above a lower one are replaced by a general word.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filingscope.llm.texthash import blocks, prefix_sums, span_hashes, word_hashes, word_spans
from filingscope.llm.workers import map_batches
from filingscope.session import scratch_dir
from filingscope.tasks import ship_by_value

KINDS = ("email", "ip", "card", "phone")
NEAR = 5            # words on either side of an entity that count as next to it
SUPPORT = 3         # different texts, or surroundings in a text, that must show a term next to an entity
GENERALISE, REMOVE = 0.9, 0.95
_FILTER_BITS = 22   # the words of interest are preselected by a bitmap of 2**22 bits

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_WORD = re.compile(r"[^ \t-\r]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        size = len(name) - len(name.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if size else None
        if domain:
            yield at - size, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def personal_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of everything personal by its form, sorted."""
    found = [(start, 0, end) for start, end in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        if "." in text:
            found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                      if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255
                             for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                      if 10 <= len(_DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def _hashes(texts: list[str]) -> np.ndarray:
    """One 64-bit hash per whole string."""
    parts = [span_hashes(prefix_sums(data), offsets[:-1], offsets[1:])
             for _, offsets, data in blocks(pa.array(texts, pa.large_string()))]
    return np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)


def _neighbours(batch: pa.RecordBatch) -> Iterator[dict]:
    """Per text, entity and word near it on its line, all hashed: how often the
    word stands there, and in how many different surroundings.  Words that hold
    part of a personal span do not count; term 0 is the entity itself."""
    keys, entities, terms, counts, surroundings = [], [], [], [], []
    for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
        spans = personal_spans(text or "")
        if not spans:
            continue
        words = [m.span() for m in _WORD.finditer(text)]
        starts = [start for start, _ in words]
        held = [(bisect_right(starts, start) - 1, bisect_left(starts, end)) for start, _, end in spans]
        personal = {i for first, stop in held for i in range(first, stop)}
        beside: dict[tuple[str, str], tuple[set, set]] = {}
        for (start, kind, end), (first, stop) in zip(spans, held, strict=True):
            left, right = max(0, first - NEAR), min(len(words), stop + NEAR)
            left = max(left, bisect_left(starts, text.rfind("\n", starts[left], start)))
            line = text.find("\n", end, words[right - 1][1])
            right = right if line < 0 else bisect_left(starts, line)
            around, entity = text[starts[left]:words[right - 1][1]], KINDS[kind] + text[start:end]
            near = {i: text[slice(*words[i])].translate(_TO_LOWER) for i in range(left, right) if i not in personal}
            for place, term in [(first, ""), *near.items()]:
                places, seen = beside.setdefault((entity, term), (set(), set()))
                places.add(start if not term else place)
                seen.add(around)
        for (entity, term), (places, seen) in beside.items():
            keys.append(key)
            entities.append(entity)
            terms.append(term)
            counts.append(len(places))
            surroundings.append(len(seen))
    yield {"text_key": pa.array(keys, pa.int64()), "entity": _hashes(entities), "term": _hashes(terms),
           "n": pa.array(counts, pa.int64()), "surroundings": pa.array(surroundings, pa.int64())}


_TO_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def _bitmap(terms: DataFrame) -> bytes:
    """A bitmap of fixed size with the bits of all ``terms`` set, merged on the executors."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(1 << _FILTER_BITS, bool)
        for batch in batches:
            bits[_bit(batch.column(0).to_numpy(zero_copy_only=False))] = True
        words = np.packbits(bits).view(np.int64)
        filled = np.flatnonzero(words)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(words[filled])], ["at", "word"])

    merged = terms.mapInArrow(collect, "at long, word long").groupBy("at").agg(F.bit_or("word").alias("word"))
    out = np.zeros(1 << (_FILTER_BITS - 6), np.int64)
    for at, word in merged.collect():  # at most 2**16 rows
        out[at] = word
    return out.tobytes()


def _bit(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)


def revealing_terms(spark: SparkSession, documents: DataFrame) -> DataFrame | None:
    """``term`` (hash of the lower-cased word) and ``remove`` (else generalise)
    of every word that reveals an entity; None if there is none.

    Everything is counted over distinct texts, so copies neither make a word
    suspicious nor hide one.  Different texts count each, also where they share
    the line that holds the entity, as a signature does.
    """
    folder = scratch_dir(spark, "privacy")
    near = map_batches(documents.select(_text_key(), "text"),
                       "text_key long, entity long, term long, n long, surroundings long", _neighbours)
    near.distinct().write.parquet(f"{folder}/near")
    near = spark.read.parquet(f"{folder}/near")
    (documents.groupBy(_text_key()).agg(F.count(F.lit(1)).alias("copies"), F.max(F.length("text")).alias("size"))
     .write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")
    characters = texts.agg(F.sum("size")).first()[0] or 1

    def shown(total: int) -> Column:
        content = F.log2(F.lit(float(total)) / F.col("entities"))
        return 1 - F.log2(F.col("n") / F.col("together")) / content

    # Words that stand next to too many other entities need no count over all
    # texts: n is at least what is seen here, and there are fewer words than characters.
    words = near.where(F.col("term") != 0)
    least = words.groupBy("term", "text_key").agg(F.max("n").alias("n")).groupBy("term").agg(F.sum("n").alias("n"))
    (words.groupBy("entity", "term")
     .agg(F.sum("n").alias("together"), F.sum("surroundings").alias("seen")).where(F.col("seen") >= SUPPORT)
     .join(near.where(F.col("term") == 0).groupBy("entity").agg(F.sum("n").alias("entities")), "entity")
     .join(least, "term").where(shown(characters) >= GENERALISE).drop("n")
     .write.parquet(f"{folder}/pairs"))
    pairs = spark.read.parquet(f"{folder}/pairs")
    if pairs.isEmpty():
        return None
    wanted = np.unpackbits(np.frombuffer(_bitmap(pairs.select("term")), np.uint8)).view(bool)

    # Texts that may have copies are counted by themselves, so that one of each is added up.
    copied = np.unpackbits(np.frombuffer(_bitmap(
        texts.where(F.col("copies") > 1).select("text_key")), np.uint8)).view(bool)

    def count(batch: pa.RecordBatch) -> Iterator[dict]:
        keys = batch.column(0).to_numpy(zero_copy_only=False)
        alone = ~copied[_bit(keys)]
        for row, offsets, data in blocks(batch.column(1)):
            words, firsts = word_hashes(data, offsets)
            words, single = words.view(np.int64), alone[row:row + len(offsets) - 1]
            groups = [(None, words[np.repeat(single, np.diff(firsts))])]
            groups += [(keys[row + i], words[firsts[i]:firsts[i + 1]]) for i in np.flatnonzero(~single)]
            for key, held in groups:
                terms, counts = np.unique(held[wanted[_bit(held)]], return_counts=True)
                yield {"text_key": pa.array([key] * (len(terms) + 1), pa.int64()), "term": np.append(terms, 0),
                       "n": np.append(counts, 0), "words": np.append(np.zeros(len(terms), np.int64), len(held))}

    once = lambda name: F.when(F.col("text_key").isNull(), F.sum(name)).otherwise(F.max(name)).alias(name)
    (map_batches(documents.select(_text_key(), "text"), "text_key long, term long, n long, words long", count)
     .groupBy("text_key", "term").agg(once("n"), once("words"))
     .groupBy("term").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).write.parquet(f"{folder}/counts"))
    counts = spark.read.parquet(f"{folder}/counts")
    total = counts.agg(F.sum("words")).first()[0]
    (pairs.join(counts.drop("words"), "term").groupBy("term").agg(F.max(shown(total)).alias("shown"))
     .where(F.col("shown") >= GENERALISE).select("term", (F.col("shown") >= REMOVE).alias("remove"))
     .write.parquet(f"{folder}/terms"))
    terms = spark.read.parquet(f"{folder}/terms")
    return None if terms.isEmpty() else terms


def _text_key() -> Column:
    """Names a text by its content, so copies share what is found about them."""
    return F.xxhash64("text", F.length("text")).alias("text_key")


def _term_spans(documents: DataFrame) -> DataFrame:
    """``text_key, terms``: [start, end, remove] of each revealing word, in
    characters, for the texts that have any.

    The result is stored: joins then know its size, and texts need no shuffle
    while it is small.
    """
    spark = documents.sparkSession
    terms = revealing_terms(spark, documents)
    if terms is None:
        return spark.range(0).select(F.col("id").alias("text_key"), F.lit(None).cast("array<array<long>>").alias("terms"))
    wanted = np.unpackbits(np.frombuffer(_bitmap(terms.select("term")), np.uint8)).view(bool)

    def locate(batch: pa.RecordBatch) -> Iterator[dict]:
        for row, offsets, data in blocks(batch.column(1)):
            hashes, rows = word_hashes(data, offsets)
            starts, stops, _ = word_spans(data, offsets)
            hit = np.flatnonzero(wanted[_bit(hashes.view(np.int64))])
            where = np.searchsorted(rows, hit, "right") - 1
            characters = np.append(0, np.cumsum((data & 0xC0) != 0x80))  # before each byte
            first = characters[offsets[where]]
            yield {"text_key": batch.column(0).take(pa.array(where + row)), "term": hashes[hit].view(np.int64),
                   "start": characters[starts[hit]] - first, "end": characters[stops[hit]] - first}

    folder = scratch_dir(spark, "privacy")
    (map_batches(documents.select(_text_key(), "text"), "text_key long, term long, start long, end long", locate)
     .join(terms, "term").groupBy("text_key")
     .agg(F.sort_array(F.collect_set(F.array("start", "end", F.col("remove").cast("long")))).alias("terms"))
     .write.parquet(f"{folder}/spans"))
    return spark.read.parquet(f"{folder}/spans")


def _all_spans(personal: list, terms: list | None) -> list[tuple[int, str, int]]:
    """Personal spans, and those of revealing words that touch none of them."""
    spans = [(start, KINDS[kind], end) for start, kind, end in personal]
    words = [(start, "removed" if remove else "generalised", end) for start, end, remove in terms or ()
             if not any(s < end and start < e for s, _, e in spans)]
    return sorted(spans + words, key=lambda span: span[0]) if words else spans


def find_private(documents: DataFrame) -> DataFrame:
    """Per row of ``documents``: ``doc_id``, the number of spans of each kind,
    ``base_sha256`` of the personal spans and ``spans``, all spans as
    ``kind:start:end``, comma-joined.  A null or empty text has none."""
    def find(batch: pa.RecordBatch) -> Iterator[dict]:
        yield {"doc_id": batch.column(0), "text_key": batch.column(1), "personal": pa.array(
            [personal_spans(text or "") for text in batch.column(2).to_pylist()], pa.list_(pa.list_(pa.int64())))}

    def describe(batch: pa.RecordBatch) -> Iterator[dict]:
        rows = [_all_spans(personal, terms) for personal, terms in zip(
            batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)]
        base = [[span for span in spans if span[1] in KINDS] for spans in rows]
        spell = lambda spans: ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)
        yield {"doc_id": batch.column(0),
               **{f"n_{kind}": pa.array([sum(s[1] == kind for s in spans) for spans in base], pa.int64())
                  for kind in KINDS},
               "base_sha256": pa.array([hashlib.sha256(spell(spans).encode()).hexdigest() for spans in base],
                                       pa.string()),
               "spans": pa.array([spell(spans) for spans in rows], pa.string())}

    found = map_batches(documents.select(F.col("doc_id").cast("long"), _text_key(), "text"),
                        "doc_id long, text_key long, personal array<array<long>>", find)
    return map_batches(
        found.join(_term_spans(documents), "text_key", "left").select("doc_id", "personal", "terms"),
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string", describe)


def sanitize(documents: DataFrame) -> DataFrame:
    """The documents with personal data replaced by its kind, like ``[email]``,
    strongly revealing words removed and weaker ones replaced by ``[term]``.
    All columns stay; other texts stay as they are, null ones null."""
    columns = documents.columns
    text = columns.index("text")

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrays, cleaned = batch.column(0).flatten(), []
            for value, terms in zip(arrays[text].to_pylist(), batch.column(1).to_pylist(), strict=True):
                parts, free = [], 0
                for start, kind, end in _all_spans(personal_spans(value or ""), terms):
                    if start >= free:
                        parts += [value[free:start], {"removed": "", "generalised": "[term]"}.get(kind, f"[{kind}]")]
                    free = max(free, end)
                cleaned.append("".join([*parts, value[free:]]) if parts else value)
            arrays[text] = pa.array(cleaned, arrays[text].type)
            yield pa.RecordBatch.from_arrays(arrays, columns)

    rows = documents.select(F.struct(*[F.col(f"`{name}`") for name in columns]).alias("row"), _text_key())
    return (rows.join(_term_spans(documents), "text_key", "left").select("row", "terms")
            .mapInArrow(clean, documents.schema))


def private_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all stored documents."""
    return find_private(spark.read.parquet(f"{tables_dir}/documents.parquet"))


ship_by_value(__name__)
