"""Batch jobs.

Each module has two kinds of function. Transformations are named with a verb and take and return
DataFrames. Job entry points are named after their output, take a SparkSession and `data_dir` (the
input directory), and compose the transformations. Jobs that write tables also take `output_dir`.
"""
