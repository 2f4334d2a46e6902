"""Publishing log days that arrive as archives, together with the staged log.

Archives hold further requests of days that the staged log covers too.  The
limit on a client's requests a day therefore counts the lines of both, and the
days that new archives touch are built again from both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingscope.plans.common import filing_complete
from filingscope.plans.daily import publish_lines, read_published
from filingscope.plans.log_store import add_archives, add_log_files
from filingscope.session import scratch_dir
from filingscope.sinks.tables import write_table
from filingscope.sources.archives import unreadable_archives
from filingscope.sources.tables import read_table


def backfill_archives(spark: SparkSession, tables_dir: str, output_dir: str) -> DataFrame:
    """Take in new archives and log files, publish every day they change, and
    return the published table.

    ``output_dir`` may be one that ``run_daily`` publishes to; later daily runs
    then keep the archived lines.  Each archive is taken in once, so running the
    backfill again changes nothing.  The names of archives that cannot be read
    whole, and why, are listed in ``quarantine/``.
    """
    out = output_dir.rstrip("/")
    archives = read_table(spark, tables_dir, "log_archive")
    days = add_log_files(spark, f"{out}/log", read_table(spark, tables_dir, "request_log"), whole_log=True)
    days |= add_archives(spark, f"{out}/archived_log", archives)
    write_table(unreadable_archives(archives), f"{out}/quarantine")
    publish_lines(spark, days, filing_complete(spark, tables_dir), out)
    return read_published(spark, out)


def backfill_archives_job(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Publish base_table from all staged and archived logs, to a new shared folder if none is given."""
    return backfill_archives(spark, tables_dir, output_dir or scratch_dir(spark, "backfill"))
