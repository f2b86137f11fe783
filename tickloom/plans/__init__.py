"""Batch jobs and queries.

A job takes input and output paths. A query takes ``(spark, data_dir)``, where ``data_dir`` contains one
``<dataset>.parquet`` per dataset, and returns a DataFrame. A query backed by a job runs that job in a new
scratch directory and returns the written output. The ``*_sql`` modules contain equivalent DuckDB SQL, which
the tests use as an independent reference.
"""
