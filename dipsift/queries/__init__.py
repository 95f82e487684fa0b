"""Predefined queries and job runs over a data directory.

Each query takes a SparkSession and a directory of `NAME.parquet` tables, and returns a DataFrame.
Queries that write output use a new scratch directory under `spark.checkpoint.dir`.
Each module's `*_sql.py` companion defines its exact expected results in DuckDB SQL for the tests.
"""
