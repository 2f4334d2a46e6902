"""filingscope: Spark jobs over the access logs of a public company-filings website.

The library reads staged web-server log lines, log archives and the company,
filing, form and industry dimension files; enforces the dimensions' keys;
removes declared crawlers, failed requests and high-volume clients; joins each
remaining request to its filing and company; and reports which companies,
filings and forms people look at.

Layout:

* ``functions``  - Column-level parsing and formatting helpers (JVM-side).
* ``sources``    - Readers: project tables, delimited text, ZIP archives, JDBC.
* ``sinks``      - Writers: delimited exports, table writes, JDBC appends.
* ``operators``  - DataFrame -> DataFrame transformations (no I/O).
* ``plans``      - Jobs over a folder of tables: ``job(spark, tables_dir)``.
* ``streaming``  - Structured Streaming versions of the staging and daily jobs.
"""

__version__ = "0.1.0"
