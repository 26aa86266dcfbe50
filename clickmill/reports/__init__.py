"""Analytical reports on the shop and web data.

Each report consists of a DataFrame transformation and a ``(spark, tables)`` entry point that applies
it to a directory of Parquet tables.
"""
