"""Readers and writers for files, topics, databases and stored tables."""
