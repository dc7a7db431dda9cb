"""Predefined queries over the standard tables. Each takes a SparkSession and the directory containing the tables.

Queries that write output use a new directory under ``spark.checkpoint.dir``. Each query module has a companion
``_sql`` module with equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
