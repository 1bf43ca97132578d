"""Predefined queries over a directory of input tables.

Every query takes ``(spark, data_dir)``. Queries that run a job write its outputs to a new directory under
``spark.checkpoint.dir``. Each ``*_sql`` module holds the DuckDB reference SQL for the corresponding query
module, which the tests use to verify its results.
"""
