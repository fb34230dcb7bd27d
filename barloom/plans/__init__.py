"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result.

Jobs that write output also take `out_dir`, which defaults to a new directory under the cluster's
shared folder. Each module has a companion `*_sql` module with DuckDB reference queries that the
tests compare the job results against.
"""
