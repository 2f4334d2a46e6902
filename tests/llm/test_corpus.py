"""Corpus operators against brute-force versions, on small invented texts."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from filingscope.llm import (
    best,
    fingerprints,
    mixing,
    nearcopies,
    packing,
    privacy,
    quality,
    repeats,
    search,
    toxicity,
    url_rules,
    weaklabels,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, __text string"


def _texts() -> list[str | None]:
    """Invented prose with copies, near copies, shared passages and odd rows."""
    dice = random.Random(5)
    words = ["".join(dice.choices("abcdeéß", k=dice.randint(1, 8))) for _ in range(300)]
    prose = lambda n: " ".join(dice.choices(words, k=n))
    passage = prose(120)
    texts = [prose(dice.randint(1, 200)) for _ in range(25)]
    texts += [texts[3], texts[3], texts[4] + " " + prose(2), passage + "\n" + prose(30), prose(9) + passage]
    long = prose(4000)
    return texts + [None, "", " \n\t", "12 34", "One", "a b c d", long, long.replace(words[0], "X", 1), "z" * 3000]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i * 3, text, None, [None, "a", "b", "ü"][i % 4], None, "clash", "clash") for i, text in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def texts():
    return {i * 3: text or "" for i, text in enumerate(_texts())}


def _lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def test_near_copies_equal_all_pairs(spark, documents, texts):
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^ \t-\r]+", _lower(text))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {key: key for key in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    found = {r[0]: r[1:] for r in nearcopies.near_copies(spark, documents).collect()}
    assert found == {key: (len(sets[key]), label[key]) for key in sets}
    assert {r[0] for r in nearcopies.drop_near_copies(spark, documents).collect()} == set(label.values())


def test_sketches_rule_out_only_sets_too_different_to_link():
    rng = np.random.default_rng(5)
    for size in (1, 5, 70, 900):
        own = [np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64)) for _ in range(3)]
        for shared in np.linspace(0, size, 8).astype(int):
            sets = own[0], np.append(own[0][:shared], own[1][shared:]), np.append(own[0], own[2][:shared])
            for other in sets[1:]:
                different = len(np.setxor1d(sets[0], other))
                found = nearcopies.least_difference(nearcopies.parities(sets[0]), nearcopies.parities(other))
                assert found <= different
    few = nearcopies.least_difference(nearcopies.parities(own[0]), nearcopies.parities(own[1]))
    assert few > 2 * 900 - 2 * 772  # 772 common ones would link them


def test_full_sets_are_stored_only_for_similar_sketches(spark, tmp_path):
    # Made-up texts: a common passage of 40 words, then 60 words of their own.
    passage = " ".join(f"same{i}" for i in range(40))
    docs = spark.createDataFrame(
        [(d, f"{passage} " + " ".join(f"own{d}x{i}" for i in range(60))) for d in range(6)], "doc_id long, text string")
    index = nearcopies.shingle_index(docs, np.zeros(1 << 18, np.int64), 75).localCheckpoint()
    classes = index.select("n", "key", "group", index.doc_id.alias("class"))
    pairs = spark.createDataFrame([(a, b) for a in range(6) for b in range(a)], "a long, b long")
    assert nearcopies._confirmed(docs, index, classes, pairs, 75, str(tmp_path)).count() == 0
    assert spark.read.parquet(f"{tmp_path}/sets").count() == 0


@pytest.mark.parametrize("length, batches", [(40, 1), (400, 4)])
def test_repeated_passages_equal_counting_every_window(spark, documents, texts, length, batches):
    data = {key: text.encode() for key, text in texts.items()}
    windows = Counter(d[i:i + length] for d in data.values() for i in range(len(d) - length + 1))
    expected = {}
    for key, d in data.items():
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - length + 1):
            if windows[d[i:i + length]] > 1:
                gone[i:i + length] = True
        kept = bytes(np.frombuffer(d, np.uint8)[~gone[:-1]])
        runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0])
        expected[key] = (len(d), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest(), kept)
    found = repeats.repeated_passages(spark, documents, length, batches).collect()
    assert {r[0]: (*r[1:5], bytes(r[5])) for r in found} == expected


def test_personal_spans_equal_plain_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", r"[0-9]+(?:\.[0-9]+){3}",
                r"[0-9](?:[ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]

    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(digits[::-1])) % 10 == 0

    dice = random.Random(1)
    for _ in range(5000):
        text = "".join(dice.choices("a14470. -+@()b.0Z", k=50))
        found = []
        for kind, pattern in enumerate(patterns):
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                if (kind == 0 or kind == 1 and all(int(p) <= 255 for p in m[0].split("."))
                        or kind == 2 and 14 <= len(digits) <= 19 and luhn(digits)
                        or kind == 3 and 10 <= len(digits) <= 15):
                    found.append((m.start(), kind, m.end()))
        assert privacy.personal_spans(text) == sorted(found)


def test_word_beside_one_address_is_revealing(spark):
    # Invented mail address and nickname.
    dice = random.Random(2)
    word = lambda: "".join(dice.choices("abcdefgh", k=5))
    rows = [(i, f"{word()} {word()} zorro {word()} me@mail.example {word()} {word()}") for i in range(8)]
    rows += [(i, " ".join(word() for _ in range(60))) for i in range(8, 60)] + [(60, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r for r in privacy.find_private(documents).collect()}
    assert all("removed:12:17" in found[i]["spans"] and found[i]["n_email"] == 1 for i in range(8))
    assert not any(found[i]["spans"] for i in range(8, 61))
    clean = {r[0]: r[1] for r in privacy.sanitize(documents).collect()}
    assert "zorro" not in clean[0] and "[email]" in clean[0] and clean[9] == rows[9][1] and clean[60] is None


@pytest.mark.parametrize("line", ["zorro84 me@mail.example", "Contact zorro84 at me@mail.example {}",
                                  "{} me@mail.example @zorro84"])
def test_revealing_word_in_fixed_wording(spark, line):
    # Invented mail address and nickname.
    dice = random.Random(3)
    prose = lambda n: " ".join("".join(dice.choices("abcdefgh", k=5)) for _ in range(n))
    rows = [(i, prose(20) + "\n" + line.format(prose(3)) + "\n" + prose(20)) for i in range(6)]
    rows += [(i, prose(60) + " Contact at") for i in range(6, 200)]
    clean = {r[0]: r[1] for r in privacy.sanitize(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert not any("zorro" in text for text in clean.values())
    assert all(clean[i].startswith(rows[i][1][:119]) for i in range(200))


def test_copies_do_not_change_what_is_revealing(spark):
    # Invented mail address, nickname and ordinary word.
    dice = random.Random(4)
    prose = lambda n: " ".join("".join(dice.choices("abcdefgh", k=5)) for _ in range(n))
    texts = [f"{prose(20)} zorro {prose(1)} me@mail.example ordinary {prose(20)}" for _ in range(4)] * 50
    texts += [f"{prose(40)} ordinary" for _ in range(60)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    clean = [r[0] for r in privacy.sanitize(documents).select("text").collect()]
    assert not any("zorro" in text for text in clean)
    assert all("ordinary" in text for text in clean)


def test_mix_reaches_targets(spark):
    rows = [(i, "w " * (1 + i % 7), ["a", "b", None][i % 3]) for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mixing_plan(spark, documents).toPandas()
    for target, part in plan.groupby("target"):
        assert abs(part.taken.sum() - target) <= 0.01 * target + 7
        assert target <= 2 * part.source_size.iloc[0] + 1e-6
    assert abs(plan.groupby("target").target.first().sum() - 1.5 * plan["size"].sum()) < 1e-3
    assert (plan.taken <= 2 * plan["size"]).all()
    assert mixing.mix_sources(spark, documents).count() == plan.copies.sum()


def test_packing_round_trip(spark, documents, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack_documents(documents, path).toPandas()
    for key, part in packed.groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[key], add_special_tokens=False).ids + [0], "<u4")
        assert part.length.sum() == len(ids)
        for r in part.itertuples():
            assert zlib.crc32(ids[r.start:r.start + r.length].tobytes()) == r.ids_crc32
    for _, part in packed.sort_values("offset").groupby("sequence_id"):
        assert list(part.offset) == [0, *part.length.cumsum()[:-1]] and part.length.sum() <= 2048


def test_best_fit_keeps_every_limit():
    bins, _ = packing.best_fit(np.full(6, 10), tokens=100, documents=2, attention=10_000)
    assert sorted(np.bincount(bins)) == [2, 2, 2]
    bins, offsets = packing.best_fit(np.array([50, 50, 10, 10]), tokens=100, documents=100, attention=2600)
    assert bins[0] != bins[1] and sorted(bins[2:]) == [0, 1] and list(offsets) == [0, 0, 50, 50]


def test_long_and_short_pieces_stored_apart_share_sequences(spark, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 200)
    pieces = spark.range(2000, numPartitions=4).selectExpr("id AS doc_id", "IF(id < 1000, 1300L, 700L) AS length")
    packed = packing.pack_pieces(pieces).toPandas()
    assert sorted(packed.doc_id) == list(range(2000))
    assert packed.groupby("sequence_id").length.sum().max() <= 2048
    assert packed.sequence_id.nunique() <= 1100  # 1000 at best, 1500 if the lengths never meet


def test_fingerprints_follow_the_text(spark, documents, texts):
    found = fingerprints.edited_fingerprints(documents).toPandas().set_index("doc_id")
    keys = sorted(texts)
    for key, after in zip(keys, keys[1:] + keys[:1], strict=True):
        text, quarter = texts[key], len(texts[key]) // 4
        edited = text[:len(text) - quarter] + texts[after][:quarter]
        assert found.edited_sha256[key] == hashlib.sha256(edited.encode()).hexdigest()
    assert found.fingerprint[9] == found.fingerprint[75]  # copies
    prose = found[(found.index < 72) & (found.n_chars > 300)]  # none is followed by a copy
    assert (prose.near_edited > prose.near_next).all()


def test_search_equals_scoring_everything(spark, documents, texts):
    words = {k: Counter(re.findall(r"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", _lower(t))) for k, t in texts.items()}
    seen = Counter(w for counts in words.values() for w in counts)
    size, mean = len(words), sum(sum(c.values()) for c in words.values()) / len(words)
    found = search.search(spark, documents, documents, top=4).toPandas()
    for query, own in words.items():
        scores = sorted((sum(
            n * np.log(1 + (size - seen[w] + 0.5) / (seen[w] + 0.5)) * c[w] * 2.2
            / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)) for w, n in own.items() if w in c)
            for c in words.values()), reverse=True)
        got = found[found.query_id == query].sort_values("rank").score
        assert np.allclose(got, [s for s in scores[:4] if s > 0])


def test_texts_are_encoded_in_small_groups(spark, monkeypatch):
    class Sizes:  # gives each text as many ids as its group has kilobytes
        def __init__(self, path):
            pass

        def encode(self, group):
            size = sum(len(text) for text in group.to_pylist()) >> 10
            return iter([bytes(4 * size)] * len(group))

    monkeypatch.setattr(packing, "WordEncoder", Sizes)
    docs = spark.range(40, numPartitions=1).selectExpr("id AS doc_id", "repeat('ab c', 25000) AS text")
    ends = packing.tokenized_pieces(docs, "sizes").selectExpr("max(start + length)").first()[0]
    assert 0 < ends <= 1200


def test_blocks_of_a_shard_lose_no_hit():
    # Made-up postings: 300 documents in several blocks, 40 frequent words and 400 rare ones.
    dice = np.random.default_rng(3)
    counts = dice.poisson(np.repeat([0.7, 0.01], [40, 400])[:, None], (440, 300))
    word, place = np.nonzero(counts)
    words = np.sort(dice.integers(1, 1 << 62, 440)).astype(np.uint64)
    held, lengths = np.unique(word), counts.sum(axis=0)
    shard = [np.arange(300) * 2, lengths, words[held], np.searchsorted(word, [*held, 440]), place.astype(np.uint16),
             counts[word, place].astype(np.uint32)]
    weights = np.where(dice.random((600, 440)) < 0.1, dice.random((600, 440)), 0)
    query, asked = np.nonzero(weights)
    found = best.BestRows(600, 10, np.float64)
    search.search_shard(shard, (np.arange(600), np.searchsorted(query, np.arange(601)), words[asked],
                                weights[query, asked]), lengths.mean(), found)
    scores = weights @ (counts * 2.2 / (counts + 1.2 * (0.25 + 0.75 * lengths / lengths.mean())))
    assert np.allclose(found.scores, -np.sort(-scores)[:, :10])
    assert np.allclose(np.take_along_axis(scores, found.ids // 2, 1), found.scores)


def test_longest_rule_decides(spark):
    urls = ["http://X.net/a", "https://a.example.net/en/x?q", "http://example.net/en", "ftp://notexample.com/de/",
            "http://example.com/de/#x", "http://w.org/fr/", "http://net", "nothing", None, "http://X.net/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.RULES, "host string, path string, verdict string")
    found = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.judge_urls(pages, rules).collect()}
    none = (None, "allow")
    assert found == {0: ("net/", "block"), 1: ("example.net/en/", "allow"), 2: ("net/", "block"), 3: none,
                     4: ("example.com/de/", "block"), 5: ("org/fr/", "allow"), 6: none, 7: none, 8: none,
                     9: ("net/", "block")}


def test_classifiers_on_held_out_labels(spark, medium_dir):
    documents = spark.read.parquet(medium_dir.replace("sf0.01", "sf0.1") + "/documents.parquet")
    labels = spark.read.parquet(medium_dir.replace("sf0.01", "sf0.1") + "/labels.parquet")
    scored = toxicity.toxic_documents(documents, labels).where("held_out").join(labels, "doc_id").toPandas()
    assert scored.predicted[scored.toxic == 1].mean() > 0.8
    assert scored.predicted[scored.toxic == 0].mean() < 0.02
    judged = quality.judge_quality(documents).join(labels, "doc_id").toPandas()
    keep = judged.quality_score >= quality.KEEP
    assert keep[judged.quality == 1].mean() > 0.98 and keep[judged.quality == 0].mean() < 0.4


def test_batches_grow_slowly_with_the_documents():
    assert [repeats.batches_for(n) for n in (0, 99_999, 100_000, 10 ** 6, 10 ** 10)] == [2, 2, 3, 4, 11]


def test_repeated_kmers_are_separate_occurrences(spark):
    rows = [(0, "a b " * 30), (1, "a b " * 300), (2, "a b " * 30)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r[0]: r[1].split(",") for r in fingerprints.with_fingerprint(frame, "text", "f").select("doc_id", "f").collect()}
    assert found[0] == found[2] and 20 < len(found[0]) <= 60 and len(found[1]) > len(found[0])


def test_patterns_of_votes_count_like_single_votes():
    votes = np.random.default_rng(3).random((500, 4)) < [0.1, 0.3, 0.2, 0.05]
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    assert np.allclose(weaklabels.posterior_labels(votes, 0.1),
                       weaklabels.posterior_labels(patterns, 0.1, counts=counts)[place.ravel()])


def test_junk_is_dropped_and_columns_stay(spark):
    dice = random.Random(6)
    prose = lambda n: " ".join("".join(dice.choices("abcdefgh", k=5)) for _ in range(n)) + "."
    rows = [(i, prose(60) if i % 5 else "BUY NOW !!! " * 40, 7.0) for i in range(400)] + [(400, None, None), (401, "", 1.0)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, quality_score double")
    kept = {r["doc_id"]: r for r in quality.keep_good_documents(documents).collect()}
    assert set(kept) == {i for i in range(402) if i % 5 or i == 400}
    assert kept[1] == documents.where("doc_id = 1").first() and kept[400]["text"] is None


def test_mix_keeps_columns_named_like_its_own(spark):
    rows = [(i, "one two", "ab"[i % 2], i, "x", i, -i, 0.5) for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, __seed long, __source string, "
                                            "__whole long, __copy long, target double")
    mixed = mixing.mix_sources(spark, documents)
    assert mixed.schema == documents.schema
    assert mixed.distinct().exceptAll(documents).count() == 0 and mixed.count() > 200


def test_empty_tables(spark, documents):
    none = documents.limit(0)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (nearcopies.near_copies(spark, none), repeats.repeated_passages(spark, none),
                   privacy.find_private(none), mixing.mix_sources(spark, none), packing.pack_documents(none, path),
                   fingerprints.edited_fingerprints(none), search.search(spark, none, none),
                   toxicity.toxic_documents(none, labels), quality.judge_quality(none)):
        assert result.count() == 0
