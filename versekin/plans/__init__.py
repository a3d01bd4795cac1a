"""Batch jobs.

Each module defines jobs that take their tables, paths and settings as arguments, and queries of
the form ``query(spark, data_dir)`` that run them on the tables in a data directory. Queries that
write take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each ``*_sql`` module provides DuckDB SQL reference implementations of the corresponding module's
exact queries. The tests compare the Spark and DuckDB results.
"""
