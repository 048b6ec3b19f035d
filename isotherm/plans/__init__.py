"""Predefined queries that run the operators and jobs on a data directory with default settings.

Every query is a function of ``(spark, data_dir)`` that returns a DataFrame. Any output is written
to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module reimplements the matching
module's queries in plain DuckDB SQL, which the tests use as an independent cross-check.
"""
