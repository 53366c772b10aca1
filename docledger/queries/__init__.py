"""Predefined queries over a folder of Parquet tables, each a function of (spark, data_dir).

Queries never modify the input folder. Those that update tables or publish reports write to the
session's scratch folder and return the results read back from it, acting as a dry run of the job.
Each `*_sql` module provides the equivalent DuckDB SQL as a reference for the tests.
"""
