"""Structured Streaming jobs.

Each ``start_*`` function starts a checkpointed query on a live source and returns it. Functions that take
``(spark, tables_dir)`` replay a stored table through that query in micro-batches and return the final result.
"""
