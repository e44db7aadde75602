"""Batch jobs. Each takes a SparkSession and an input directory, and returns a DataFrame.

Jobs that write tables also take an `output_dir`, which defaults to a new subdirectory of the
session's shared directory. The `.sql` files next to the jobs contain the equivalent SQL queries.
"""
