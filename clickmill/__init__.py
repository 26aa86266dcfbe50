"""Clickstream and e-commerce data jobs for Apache Spark."""

__version__ = "0.1.0"
