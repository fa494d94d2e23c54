"""Structured Streaming jobs that keep result tables current.

Running totals live in Spark's state store (in the query's checkpoint
folder), so a stopped query resumes from its last committed micro-batch
without losing or double-counting rows. Results are written as keyed change
tables (see ``keyed_table``); quarantined rows go to an append-only file sink.
"""
