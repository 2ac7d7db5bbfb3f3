"""Batch jobs that connect operators to their inputs and outputs.

Every job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. A job module's matching
``*_sql`` module holds the DuckDB reference queries that the tests compare its results against.
"""
