"""Migration jobs built from the operators.

Every public job takes ``(spark, snapshot_dir)`` - the folder holding one
Parquet folder per table - and returns a DataFrame.  Jobs whose output can be
stated as SQL carry it as a module constant named ``<JOB>_SQL``; the tests run
that SQL in DuckDB over the same tables and compare.
"""
