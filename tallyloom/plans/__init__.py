"""Whole queries over a folder of tables, and standalone jobs.

Each query function takes ``(spark, tables)`` where ``tables`` is the folder
holding ``<name>.parquet`` tables, and returns a lazy DataFrame. Constants
ending in ``_SQL`` state the same result in plain SQL over the raw tables;
the tests compare both.
"""
