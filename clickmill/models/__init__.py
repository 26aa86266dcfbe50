"""Predictive models trained with Spark on the matrices and feature tables.

Each job holds out some data from training, evaluates on it, and writes its ``model``, its
``quality`` report and any other artifacts to a single output directory.
"""
