"""Runnable jobs. Each takes a SparkSession and an input data directory and returns its result."""
