"""Predefined queries over a directory of the standard tables.

Each query is a function that takes ``(spark, tables_dir)`` and returns a DataFrame. Queries that
write output use a new directory under the session's checkpoint directory and return the written data.

A constant named after a query with an ``_SQL`` suffix holds the equivalent DuckDB SQL. The tests
compare the two results; the library itself never runs the SQL.
"""
