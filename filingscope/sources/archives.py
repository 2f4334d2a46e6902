"""Reading daily log archives (ZIP files holding one ``.csv`` member each).

A ZIP file cannot be split, so one task unpacks each archive with the standard
library's ``zipfile``; archives spread over tasks.  Members are decompressed in
pieces, twice: first only to compare checksums, so that a damaged archive gives
no lines at all, then to give out lines in bounded batches.  A task so holds the
compressed archives of one batch and a few pieces, however long the members are.
Everything after unpacking (splitting fields, typing) is built-in Spark
expressions.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingscope.operators.staging import type_log_fields
from filingscope.schemas import LOG_FIELDS
from filingscope.tasks import ship_by_value

ship_by_value(__name__)

ARCHIVE_LINE_SCHEMA = T.StructType([
    T.StructField("archive_name", T.StringType()),
    T.StructField("member_name", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("field_count", T.IntegerType()),
])

ARCHIVE_STATUS_SCHEMA = T.StructType([
    T.StructField("archive_name", T.StringType()),
    T.StructField("readable", T.BooleanType()),
    T.StructField("error", T.StringType()),
])

BATCH_LINES = 20_000
PIECE_BYTES = 1 << 18


def _members(archive: zipfile.ZipFile) -> list[zipfile.ZipInfo]:
    return [info for info in archive.infolist() if info.filename.endswith(".csv")]


def _test(content: memoryview) -> None:
    """Decompress every member in pieces, keeping none; raises if any cannot be read whole.

    ``zipfile`` compares a member's checksum once its last piece is read.
    """
    with zipfile.ZipFile(_opened(content)) as archive:
        for info in archive.infolist():
            with archive.open(info) as member:
                while member.read(PIECE_BYTES):
                    pass


def _opened(content: memoryview) -> io.BufferedIOBase:
    return pa.BufferReader(content)  # reads the value where it lies


def _data_lines(member: io.BufferedIOBase) -> Iterator[str]:
    """Data lines of one member: UTF-8, split at LF with one CR before it
    dropped, the header (first line) and empty lines skipped."""
    for i, line in enumerate(io.BufferedReader(member, PIECE_BYTES)):
        line = line.removesuffix(b"\n").removesuffix(b"\r")
        if i and line:
            yield line.decode("utf-8", errors="replace")


def _lines_of(name: str, content: memoryview) -> Iterator[tuple[str, str, int, str, int]]:
    with zipfile.ZipFile(_opened(content)) as archive:
        for info in _members(archive):
            with archive.open(info) as member:
                for number, line in enumerate(_data_lines(member), start=1):
                    yield name, info.filename, number, line, line.count(",") + 1


def _error(content: memoryview | None) -> str | None:
    """Why the archive cannot be read whole, or None if it can."""
    if content is None:
        return "no content"
    try:
        _test(content)
    except Exception as error:  # a damaged file can make the codec fail in any way
        return f"{type(error).__name__}: {error}"
    return None


def _each_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, memoryview | None]]:
    for batch in batches:
        for name, content in zip(batch.column(0), batch.column(1), strict=True):
            yield name.as_py(), memoryview(content.as_buffer()) if content.is_valid else None


def _batches(rows: Iterator[tuple], schema: T.StructType) -> Iterator[pa.RecordBatch]:
    """Arrow batches of at most ``BATCH_LINES`` rows."""
    types = [pa.int32() if isinstance(f.dataType, T.IntegerType) else pa.bool_() if isinstance(f.dataType, T.BooleanType)
             else pa.string() for f in schema.fields]
    while held := list(islice(rows, BATCH_LINES)):
        columns = [pa.array(values, kind) for values, kind in zip(zip(*held, strict=True), types, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, schema.names)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lines = (line for name, content in _each_archive(batches) if _error(content) is None
             for line in _lines_of(name, content))
    return _batches(lines, ARCHIVE_LINE_SCHEMA)


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    errors = ((name, _error(content)) for name, content in _each_archive(batches))
    return _batches(((name, error is None, error) for name, error in errors), ARCHIVE_STATUS_SCHEMA)


def archive_lines(archives: DataFrame) -> DataFrame:
    """Raw data lines of every readable archive.

    ``archives`` has ``archive_name`` and ``content`` (the ZIP bytes).  Returns
    archive_name, member_name, line_number (1 for the first data line),
    line (untrimmed, without its line end) and field_count.
    """
    return archives.select("archive_name", "content").mapInArrow(_unpack, ARCHIVE_LINE_SCHEMA)


def archive_status(archives: DataFrame) -> DataFrame:
    """Whether each archive can be read whole, with the error when it cannot."""
    return archives.select("archive_name", "content").mapInArrow(_check, ARCHIVE_STATUS_SCHEMA)


def unreadable_archives(archives: DataFrame) -> DataFrame:
    """Archives to set aside: they cannot be read completely as ZIP files."""
    return archive_status(archives).where(~F.col("readable")).select("archive_name", "error")


def split_log_line(lines: DataFrame) -> DataFrame:
    """Bind comma-separated fields of ``line`` to the fifteen log fields by
    position: no quoting, missing trailing fields NULL, extra fields ignored."""
    parts = F.split(F.col("line"), ",", -1)
    return lines.select(
        "*", *[F.try_element_at(parts, F.lit(i + 1)).alias(name)
               for i, name in enumerate(LOG_FIELDS)])


def typed_archive_lines(archives: DataFrame) -> DataFrame:
    """Archive lines typed exactly like the staged log, keyed by
    (archive_name, line_number)."""
    return type_log_fields(split_log_line(archive_lines(archives)),
                           keep=("archive_name", "line_number"))


def read_zipped_logs(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of ZIP log archives stored as files under ``path``."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
             .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("archive_name"),
                     "content"))
    return archive_lines(files)
