"""Predefined queries over a directory of tables, each a function of ``(spark, data_dir)``.

A query that runs a job gives it a new directory under ``spark.checkpoint.dir`` and returns the
output written there. The ``*_sql`` modules define equivalent DuckDB SQL queries for the tests.
"""
