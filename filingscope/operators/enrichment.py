"""Attaching filing and company details to requests.

``filing_complete`` is one row per kept filing and filer with the company
name; ``base_table`` is one row per cleaned request whose (cik, accession)
names a known filing.  Filing keys are composite: one accession can list
several filers, so requests are always matched on both columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingscope.schemas import BASE_TABLE_COLUMNS, FILING_COMPLETE_COLUMNS


def enrich_filings(filing: DataFrame, company: DataFrame) -> DataFrame:
    """Inner join on ``cik``: each kept filing gains its company's name."""
    names = company.select("cik", F.rtrim("name").alias("name"))
    return filing.join(names, "cik", "inner").select(*FILING_COMPLETE_COLUMNS)


# Filing tables up to this many rows (about 100 bytes each) are broadcast to
# the tasks holding the requests; larger ones are joined by shuffle.
BROADCAST_FILINGS_LIMIT = 1_000_000


def enrich_requests(processed_logs: DataFrame, filing_complete: DataFrame,
                    keep: tuple[str, ...] = (), broadcast_filings: bool = False) -> DataFrame:
    """Inner join on (cik, accession); unmatched and NULL-keyed requests drop out.

    Both sides grow with the data.  Pass ``broadcast_filings`` only after
    checking the filing table's size (see ``BROADCAST_FILINGS_LIMIT``): the
    requests then stay where they are.  Otherwise the join shuffles, and
    adaptive execution splits the partitions of very popular filings.
    """
    fc = filing_complete.select("cik", "accession", "filing_date", "form", "name")
    if broadcast_filings:
        fc = F.broadcast(fc)
    return processed_logs.join(fc, ["cik", "accession"], "inner").select(
        *BASE_TABLE_COLUMNS, *keep)
