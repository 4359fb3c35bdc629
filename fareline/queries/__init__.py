"""Entry points for every job and report, each with the signature ``(spark, extract_dir)``.

An extract is a directory with one Parquet table per feed. These functions run the library on an
extract without an existing lake, e.g. to test a change on a copy of production data or to run an
ad hoc query. Jobs that write tables use a new scratch lake and return the data read back from it.

The ``sql`` directory has plain SQL equivalents of the queries that can be expressed exactly in SQL.
"""
