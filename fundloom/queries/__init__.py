"""Predefined queries: functions of ``(spark, data_dir)`` that read a directory of extracts and return a DataFrame.

Queries that also write files accept an ``out_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
Queries expressible in SQL have an equivalent DuckDB statement in ``sql/``, and the tests compare the two results.
"""
