"""Utilities for controlling when and how often Spark evaluates a query plan."""
