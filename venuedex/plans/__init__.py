"""Predefined queries. Each takes a SparkSession and the input table directory and returns a DataFrame.

Queries that write files also accept ``out_dir``. If it is omitted, they use a new temporary directory that
is deleted when the application exits.

Each companion ``*_sql`` module provides equivalent DuckDB SQL that the tests use as a reference.
"""
