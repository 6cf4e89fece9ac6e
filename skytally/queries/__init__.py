"""Predefined queries. Each takes a SparkSession and a folder of raw tables and returns a DataFrame.

Queries write to scratch space unless given an ``output``. To persist all of a job's outputs, call
it from `skytally.plans` or `skytally.streaming` with your own output folder.

Queries that can be expressed in plain SQL have a DuckDB reference version alongside for testing.
"""
