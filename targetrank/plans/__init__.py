"""Batch jobs that apply operators to stored tables.

Every job is a function ``job(spark, source, output=None, **options)`` that returns its result as a
DataFrame. ``source`` is the directory of input tables. Jobs write to ``output``, where downstream
jobs can read the results; it defaults to a new directory under ``spark.checkpoint.dir``.

The ``*_sql`` modules provide equivalent DuckDB SQL queries for the tests to compare against.
"""
