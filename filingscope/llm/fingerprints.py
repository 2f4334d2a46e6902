"""Fingerprints of documents that reflect edit distance (order MinHash).

A text is cut into short pieces; k consecutive pieces are a k-mer, numbered by
how often it occurred before.  K-mer and number are hashed together, so each
occurrence has a place of its own in the order of hashes, which also deals them
into slots.  Each slot keeps its two smallest, in the order they have in the
text, and hashes that tuple.  Two texts agree in a slot only if the same k-mers are smallest
*and* stand in the same order, so moved passages lower the likeness, which a
plain MinHash would not notice.  Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KMER = 2             # pieces per k-mer
PIECE = r"\S{1,12}"  # a piece: a word, or up to twelve characters of a longer one
_PLACE = (1 << 24) - 1  # low bits of a packed value: the place in the text
_SLOT_SHIFT = 58        # the top six bits choose one of 64 slots


def _packed(hashed: Column, place: Column) -> Column:
    """A hash in the high bits, which decide the order, and a place in the low ones."""
    return hashed.bitwiseAND(F.lit(~_PLACE)).bitwiseOR(
        F.coalesce(place, F.lit(0)).cast("long").bitwiseAND(F.lit(_PLACE)))


def _high(value: Column) -> Column:
    return F.shiftright(value, 24)


def with_fingerprint(frame: DataFrame, text: str, out: str) -> DataFrame:
    """Add ``out``: per filled slot eight hexadecimal digits, comma-joined.

    A null or empty text, or one of white space only, gives an empty string.
    Equal texts have equal fingerprints.  Each step is a column of its own that
    the next reads more than once, so that Spark computes it once per row.
    """
    pieces, kmers = F.col(f"__{out}_pieces"), F.col(f"__{out}_kmers")
    equal, firsts = F.col(f"__{out}_equal"), F.col(f"__{out}_firsts")
    slot = lambda value: F.shiftrightunsigned(value, _SLOT_SHIFT)
    place = lambda value: value.bitwiseAND(F.lit(_PLACE))
    frame = frame.withColumn(f"__{out}_pieces", F.regexp_extract_all(
        F.coalesce(F.col(text), F.lit("")), F.lit(PIECE), F.lit(0)))
    whole = F.greatest(F.size(pieces) - (KMER - 1), F.least(F.size(pieces), F.lit(1)))
    # Sorted, equal k-mers stand together in text order, so the n-th of a run is
    # the k-mer's n-th occurrence.
    frame = frame.withColumn(f"__{out}_equal", F.sort_array(F.transform(
        F.slice(pieces, F.lit(1), whole),
        lambda piece, i: _packed(F.xxhash64(piece, *[F.get(pieces, i + j) for j in range(1, KMER)]), i))))
    frame = frame.withColumn(f"__{out}_firsts", F.array_compact(F.transform(
        equal, lambda value, i: F.when((i == 0) | (_high(F.get(equal, i - 1)) != _high(value)), i))))
    occurrences = lambda first, j: F.transform(
        F.slice(equal, first + 1, F.coalesce(F.get(firsts, j + 1), F.size(equal)) - first),
        lambda value, n: F.when(n == 0, value).otherwise(_packed(F.xxhash64(_high(value), n), place(value))))
    # First occurrences keep their hash, so a text that repeats nothing is in order already.
    frame = frame.withColumn(f"__{out}_kmers", F.when(F.size(firsts) == F.size(equal), equal).otherwise(
        F.sort_array(F.flatten(F.transform(firsts, occurrences)))))

    def entry(value: Column, i: Column) -> Column:
        """The slot's two smallest k-mers, hashed in text order, behind the slot's number."""
        other = F.when(slot(F.get(kmers, i + 1)) == slot(value), F.get(kmers, i + 1))
        ordered = F.when(place(other) < place(value), F.xxhash64(_high(other), _high(value))).otherwise(
            F.xxhash64(_high(value), _high(other)))
        number = F.shiftleft(slot(value), 26).bitwiseOR(F.shiftrightunsigned(ordered, 38))
        return F.lpad(F.hex(number), 8, "0")

    return frame.withColumn(out, F.lower(F.array_join(F.transform(
        kmers, lambda value, i: F.when(
            (i == 0) | (slot(F.get(kmers, i - 1)) != slot(value)), entry(value, i))), ","))).drop(
                f"__{out}_pieces", f"__{out}_equal", f"__{out}_firsts", f"__{out}_kmers")


def likeness(a: Column, b: Column) -> Column:
    """Share of slots in which two fingerprints agree, 0 to 1; two empty ones agree."""
    left, right = F.split(a, ","), F.split(b, ",")
    return F.size(F.array_intersect(left, right)) / F.greatest(F.size(left), F.size(right)).cast("double")


def with_next(frame: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>``: the value of the next row by ``key``, cyclically.

    Rows are dealt to ranges of the key, whose bounds are keys that occur.  The
    row at a bound also goes to the range before, so every range can look one
    row ahead by itself.  Rows without a key count as having the largest one.
    """
    last = (1 << 63) - 1
    frame = frame.withColumn("__key", F.coalesce(F.col(key).cast("long"), F.lit(last)))
    ranges = 2 * int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = frame.agg(F.min("__key").alias("least"), F.percentile_approx(
        "__key", [i / ranges for i in range(1, ranges)], 20 * ranges).alias("cuts")).first()
    if found.least is None:
        return frame.drop("__key").withColumns({f"next_{c}": F.col(c) for c in columns})
    bounds = sorted({found.least, *found.cuts})
    cuts = F.array(*[F.lit(b).cast("long") for b in bounds])
    own = F.size(F.filter(cuts, lambda b: b <= F.col("__key")))
    place = lambda part, kind: F.struct(part.alias("part"), F.lit(kind).alias("kind"))
    frame = frame.withColumn("__own", own).withColumn("__at", F.explode(F.array_compact(F.array(
        place(F.col("__own"), 0),
        F.when((F.col("__own") > 1) & F.array_contains(cuts, F.col("__key")), place(F.col("__own") - 1, 1)),
        F.when(F.col("__key") == F.lit(bounds[0]), place(F.lit(len(bounds)), 2))))))
    ahead = Window.partitionBy("__at.part").orderBy(F.col("__at.kind") == 2, "__key", *columns)
    return (frame.withColumns({f"next_{c}": F.lead(c).over(ahead) for c in columns})
            .where(F.col("__at.kind") == 0).drop("__key", "__own", "__at"))


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and a copy whose last quarter is replaced.

    The last floor(n/4) characters give way to the first as many of the next
    document by ``doc_id`` (the first follows the last).  Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``.  A null text counts as empty; rows with the same id follow
    each other in text order.
    """
    rows = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = with_next(with_fingerprint(rows, "text", "fingerprint"), "doc_id", ["text", "fingerprint"])
    rows = rows.withColumn("n_chars", F.length("text").cast("long"))
    quarter = F.floor(F.col("n_chars") / 4).cast("int")
    rows = rows.withColumn("__edited", F.concat(
        F.left("text", F.col("n_chars").cast("int") - quarter), F.left("next_text", quarter)))
    rows = with_fingerprint(rows, "__edited", "edited_fingerprint")
    return rows.select(
        "doc_id", "n_chars", F.sha2("__edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def document_fingerprints_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all stored documents and of their edited copies."""
    return edited_fingerprints(spark.read.parquet(f"{tables_dir}/documents.parquet"))
