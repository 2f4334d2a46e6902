"""Bulk appends of the kept dimension rows into relational tables.

The load publishes parents first (industry and form, then company, then
filing) so that the database's own key and reference checks pass.  Rows are
checked by ``operators.dimensions`` before they are written, and each table is
written in parallel batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingscope.operators.dimensions import LoadedDimensions

# Column order of the relational tables.
DATABASE_COLUMNS = {
    "Industry": ["sic", "industry_desc"],
    "Form": ["form", "form_desc"],
    "Company": ["cik", "name", "sic", "address", "phone", "state_inc"],
    "Filing": ["accession", "cik", "filing_date", "form"],
}


def write_jdbc_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                     batch_size: int = 5_000, num_partitions: int | None = None) -> None:
    """Append ``df`` to ``table`` in batches of ``batch_size`` rows per statement."""
    props = {"batchsize": str(batch_size), **properties}
    if num_partitions:
        props["numPartitions"] = str(num_partitions)
    df.write.jdbc(url, table, mode="append", properties=props)


def publish_dimensions(dims: LoadedDimensions, url: str, properties: dict[str, str],
                       batch_size: int = 5_000) -> None:
    """Append the kept dimension rows, parents before children.

    The filing date is written as ``YYYY-MM-DD`` text, as the relational table
    keeps it.  An append is not idempotent: rerun a failed publish into empty
    tables (or a staging schema that is swapped in afterwards).
    """
    tables = {
        "Industry": dims.industry, "Form": dims.form, "Company": dims.company,
        "Filing": dims.filing.withColumn("filing_date",
                                         F.date_format("filing_date", "yyyy-MM-dd")),
    }
    for table in ("Industry", "Form", "Company", "Filing"):
        write_jdbc_table(tables[table].select(*DATABASE_COLUMNS[table]), url, table,
                         properties, batch_size)
