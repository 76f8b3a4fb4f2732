"""Batch jobs, grouped by domain.

Each job takes a SparkSession and an input directory and returns its result. Jobs that write files
also take ``output_dir``. The transformations in each module can be applied to your own DataFrames.
"""
