"""Predefined queries: functions that take ``(spark, data_dir)`` and read a folder of input tables.

Each query that writes tables uses its own scratch warehouse. Queries that can be expressed in SQL have a
DuckDB equivalent with the same name in ``sql/``, and the tests compare the two results.
"""
