"""Predefined jobs and reports for a standard export of loan applications.

Each takes a SparkSession and the input data directory, and returns a DataFrame. Jobs that persist
data write to ``output``, which defaults to a new directory under ``spark.checkpoint.dir``. The
``*_sql`` modules contain equivalent DuckDB queries that the tests use as a reference.
"""
