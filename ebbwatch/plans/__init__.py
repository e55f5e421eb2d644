"""Batch jobs.

Each job takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write
output also take ``output_dir``, which defaults to a new directory on shared storage.
``sql/`` contains DuckDB SQL reference queries for the deterministic results, used by the tests.
"""
