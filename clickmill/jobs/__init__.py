"""Batch jobs.

Each module has three layers: DataFrame transformations; ``run_*`` entry points that read and write
external paths and stores; and ``(spark, tables)`` functions that run the job against a directory
of Parquet tables and return its stored output.
"""
