"""Jobs over a folder of stored tables: each ``*_job(spark, tables_dir)`` returns a DataFrame."""
