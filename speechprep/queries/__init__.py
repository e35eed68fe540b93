"""Predefined queries over a corpus snapshot, each a function of `(spark, data_dir)`.

The companion `*_sql` modules define equivalent DuckDB queries, which the tests use as a reference.
"""
