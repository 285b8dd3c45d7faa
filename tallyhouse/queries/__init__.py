"""Every job and report as a function of `(spark, snapshot)` that returns a DataFrame.

A snapshot is a read-only folder with one `<table name>.parquet` per table. Queries that write use
a temporary warehouse initialized from it. The `sql` folder holds independent DuckDB reference
queries for the same results; see `load_expected_sql`.
"""
