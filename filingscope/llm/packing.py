"""Pack tokenized documents into training sequences by vector best-fit.

Each document's token ids, closed by an end id, are cut only where they exceed
the sequence length.  A sequence has three capacities: tokens, documents and
attention cost (the sum of squared piece lengths).  Pieces are placed from long
to short; of the open sequences that can take a piece under every capacity, the
one left with the smallest weighted norm of residual capacities gets it.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingscope.llm.workers import map_batches, worker_state
from filingscope.tasks import ship_by_value

LENGTH = 2048
# Pieces packed together in memory.  Every block holds the whole table's mix of
# lengths, so larger blocks would save well under one sequence in a hundred.
BLOCK = 16_384
_WEIGHTS = (1.0, 0.01, 0.01)  # of tokens, documents and attention cost in the norm
_CACHED_PARTS = 500_000  # of words, per Python worker: about 100 MB
_TEXT_BYTES = 1 << 20  # encoded together; each byte takes some fifty of memory
_LETTERS, _MARKS = "[A-Za-zÀ-ÖØ-öø-ÿ]", r"[!-&(-/:-@\[-`{-~]"
_PLAIN = re.compile(f"{_LETTERS}+|{_MARKS}+")


class WordEncoder:
    """Token ids of texts, encoding each distinct word of a batch once.

    For tokenizers that drop white space and never join characters across it: a
    text's ids are then those of its space-separated words in order.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._whole = Tokenizer.from_file(path)
        # Plain letters need no normalisation beyond lower case, and the last
        # token of a word is marked as such: many words can then go through the
        # merges as one text, if the tokenizer agrees.
        self._merges = Tokenizer(self._whole.model)
        self._merges.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        suffix = self._whole.model.end_of_word_suffix
        vocabulary = self._whole.get_vocab()
        self._last = np.zeros(max(vocabulary.values()) + 1, bool)
        self._last[[number for token, number in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self._joined = bool(suffix)
        self._parts = {"": b""}
        sample = ["Word", "Übergröße,", "ÊTRE!!", "niño.", "a?!", "x_(#"]
        if self._joined and list(self.encode(pa.array(sample))) != self._encode_each(sample):
            self._joined, self._parts = False, {"": b""}

    def _encode_each(self, words: list[str]) -> list[bytes]:
        return [array("I", encoding.ids).tobytes()
                for encoding in self._whole.encode_batch_fast(words, add_special_tokens=False)]

    def _encode_joined(self, parts: list[str]) -> Iterator[bytes]:
        """Ids of parts that are all letters or all marks, cut after each last token."""
        for at in range(0, len(parts), 1000):
            text = " ".join(parts[at:at + 1000])
            ids = np.array(self._merges.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)
            ends = (4 * np.flatnonzero(self._last[ids]) + 4).tolist()
            held = ids.tobytes()
            yield from (held[start:end] for start, end in zip([0, *ends], ends))

    def _part_ids(self, parts: list[str]) -> list[bytes]:
        """Ids of distinct parts, of which new ones are encoded and kept."""
        if len(self._parts) > _CACHED_PARTS:
            self._parts = {"": b""}
        known = self._parts
        new = [part for part in parts if part not in known]
        plain = [part for part in new if _PLAIN.fullmatch(part)] if self._joined else []
        known.update(zip(plain, self._encode_joined(plain), strict=True))
        other = [part for part in new if part not in known]
        known.update(zip(other, self._encode_each(other), strict=True))
        return [known[part] for part in parts]

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Per text, its ids as unsigned 32-bit numbers in the machine's order."""
        split = pc.split_pattern(pc.replace_substring(pc.fill_null(texts, ""), "\n", " "), " ")
        words = split.flatten().dictionary_encode()
        first, second = words.dictionary, pa.array([""] * len(words.dictionary), pa.string())
        if self._joined:  # take letters and closing marks apart: far fewer differ
            found = pc.extract_regex(first, f"^(?P<letters>{_LETTERS}+)(?P<marks>{_MARKS}*)$")
            first = pc.coalesce(pc.utf8_lower(pc.struct_field(found, "letters")), first)
            second = pc.fill_null(pc.struct_field(found, "marks"), "")
        parts = pa.concat_arrays([first, second]).dictionary_encode()
        encoded = self._part_ids(parts.dictionary.to_pylist())
        pool = np.frombuffer(b"".join(encoded), np.uint32)
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        # The two parts of every word in turn, and each one's ids from the pool.
        numbers = parts.indices.to_numpy().reshape(2, -1).T[words.indices.to_numpy()].ravel()
        counts = sizes[numbers]
        ends = np.append(0, np.cumsum(counts))
        shifts = (np.cumsum(sizes) - sizes)[numbers] - ends[:-1]
        ids = pool[np.arange(ends[-1]) + np.repeat(shifts, counts)]
        offsets = split.offsets.to_numpy()
        bounds = ends[2 * (offsets - offsets[0])].tolist()
        for start, end in zip(bounds, bounds[1:]):
            yield ids[start:end].tobytes()


def tokenized_pieces(documents: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = 0) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` per piece of each document.

    ``tokenizer`` is the path of a tokenizer file that every worker can read.
    A null or empty text is one piece holding only the end id.
    """
    end = array("I", [end_id]).tobytes()

    def cut(batch: pa.RecordBatch) -> Iterator[dict]:
        encoder = worker_state("encoder:" + tokenizer, lambda: WordEncoder(tokenizer))
        ids, texts = batch.column(0), batch.column(1)
        # Texts are encoded together up to a size, so that long ones fit in memory.
        group = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64) // _TEXT_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        for at, until in zip(bounds, bounds[1:]):
            rows, places, starts, lengths, sums = [], [], [], [], []
            for row, encoded in enumerate(encoder.encode(texts.slice(at, until - at)), at):
                encoded += end
                for piece, start in enumerate(range(0, len(encoded), 4 * length)):
                    held = encoded[start:start + 4 * length]
                    rows.append(row)
                    places.append(piece)
                    starts.append(start // 4)
                    lengths.append(len(held) // 4)
                    sums.append(zlib.crc32(held))
            yield {"doc_id": ids.take(pa.array(rows, pa.int64())), "piece": pa.array(places, pa.int32()),
                   "start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64()),
                   "ids_crc32": pa.array(sums, pa.int64())}

    return map_batches(documents.select(F.col("doc_id").cast("long"), "text"),
                       "doc_id long, piece int, start long, length long, ids_crc32 long", cut)


def best_fit(lengths: np.ndarray, tokens: int, documents: int, attention: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset for every piece; see the module's description."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    capacity = np.array([tokens, documents, attention], float)
    scale = (np.array(_WEIGHTS) / capacity ** 2)[:, None]
    left = np.empty((3, len(lengths)))  # residual capacities of the open bins
    number = np.empty(len(lengths), np.int64)
    shortest = lengths.min(initial=tokens)
    opened = used = 0
    for i in order:
        size = int(lengths[i])
        need = np.array([size, 1, size * size], float)[:, None]
        after = left[:, :opened] - need
        fits = np.flatnonzero((after >= 0).all(axis=0))
        if len(fits):
            at = fits[np.argmin((after[:, fits] ** 2 * scale).sum(axis=0))]
        else:
            at, opened = opened, opened + 1
            left[:, at], number[at] = capacity, used
            used += 1
        bins[i], offsets[i] = number[at], tokens - left[0, at]
        left[:, at] -= need[:, 0]
        if left[0, at] < shortest or left[1, at] < 1:  # nothing fits any more: close it
            opened -= 1
            left[:, at], number[at] = left[:, opened], number[opened]
    return bins, offsets


def pack_pieces(pieces: DataFrame, length: int = LENGTH, documents: int | None = None,
                attention: int | None = None) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece.

    ``documents`` and ``attention`` limit the documents and the attention cost
    of a sequence; by default neither binds before the tokens do.  Pieces are
    first spread by a hash, so that long and short ones meet however they are stored.
    """
    documents, attention = documents or length, attention or length * length

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        block = TaskContext.get().partitionId() << 40
        held: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            nonlocal block
            table = pa.Table.from_batches(held).combine_chunks()
            bins, offsets = best_fit(table["length"].to_numpy(), length, documents, attention)
            table = table.append_column("sequence_id", pa.array(bins + block)).append_column(
                "offset", pa.array(offsets))
            block += int(bins.max()) + 1
            held.clear()
            return table.to_batches()[0]

        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                held.append(batch.slice(at, BLOCK))
                if sum(map(len, held)) >= BLOCK:
                    yield flush()
        if sum(map(len, held)):
            yield flush()

    schema = ", ".join(f"{name} {kind}" for name, kind in pieces.dtypes)
    spread = F.xxhash64(*[F.col(f"`{name}`") for name in pieces.columns])
    return (pieces.repartition(spread).sortWithinPartitions(spread)
            .mapInArrow(pack, f"{schema}, sequence_id long, offset long"))


def pack_documents(documents: DataFrame, tokenizer: str, length: int = LENGTH, **limits) -> DataFrame:
    """Tokenize and pack all documents: one row per piece with its place.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Repeated rows are packed once each; an empty table gives no rows.
    """
    return pack_pieces(tokenized_pieces(documents, tokenizer, length), length, **limits)


def packed_documents_job(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all stored documents with the word-end BPE vocabulary in ``tokenizers``
    (by default the folder that TOKENIZER_DIR names)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                          os.path.join(folder, "word_bpe_49k.json"))


ship_by_value(__name__)
