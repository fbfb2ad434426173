"""Predefined jobs and reports that run on a directory of input tables.

Every plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Plans that
persist data write to a new directory under ``spark.checkpoint.dir``. The ``*_sql`` modules hold
equivalent DuckDB reference queries, which the tests use to validate the plans.
"""
