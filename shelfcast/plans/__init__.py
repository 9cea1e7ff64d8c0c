"""Batch jobs. Each takes a SparkSession and paths, writes its results, and is safe to rerun if interrupted."""
