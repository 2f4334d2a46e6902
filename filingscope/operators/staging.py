"""Staging the raw log text: pick current deliveries and type the fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingscope.functions import clean_text, parse_date, parse_int
from filingscope.schemas import LOG_FIELDS, LOG_INT_FIELDS
from filingscope.session import measured_side


def latest_deliveries(raw: DataFrame) -> DataFrame:
    """One row per file: ``file_name`` and the ``loaded_at`` of its latest delivery."""
    return raw.groupBy("file_name").agg(F.max("loaded_at").alias("loaded_at"))


def current_lines(raw: DataFrame) -> DataFrame:
    """Lines of each file's latest delivery; earlier deliveries are ignored.

    The per-file maximum is a partial aggregate (one row per file), computed
    first, and the lines are kept by a semi join on (file_name, loaded_at).
    With few enough files to broadcast, the lines stay where they are read.
    """
    return raw.join(measured_side(latest_deliveries(raw)), ["file_name", "loaded_at"], "left_semi")


def type_log_fields(lines: DataFrame, keep: tuple[str, ...] = ("line_id", "file_name")) -> DataFrame:
    """Type the fifteen text fields of log lines.

    Text fields lose trailing spaces and an empty field becomes NULL; integer
    fields keep the integer part of ``[sign]digits[.digits]`` (else NULL, also
    on overflow); ``access_date`` reads ``YYYY-M-D`` as a real calendar date.
    Columns named in ``keep`` pass through first, unchanged.

    Cleaning is its own projection, so each field is trimmed once and the
    parsers read the cleaned column.
    """
    cleaned = lines.select(*[F.col(c) for c in keep],
                           *[clean_text(name).alias(name) for name in LOG_FIELDS])
    typed = []
    for name in LOG_FIELDS:
        if name in LOG_INT_FIELDS:
            typed.append(parse_int(name, LOG_INT_FIELDS[name], trimmed=True).alias(name))
        elif name == "access_date":
            typed.append(parse_date(name, trimmed=True).alias(name))
        else:
            typed.append(F.col(name))
    return cleaned.select(*[F.col(c) for c in keep], *typed)


def stage_request_log(raw: DataFrame) -> DataFrame:
    """The typed log table: current lines only, seventeen typed columns."""
    return type_log_fields(current_lines(raw))
