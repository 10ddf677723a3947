"""Batch jobs, grouped by domain.

Each module provides up to three layers: DataFrame transformations, jobs that take input and output
paths, and queries that take a SparkSession and a data folder.
"""
