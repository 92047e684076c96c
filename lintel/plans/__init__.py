"""Batch jobs: read tables, apply operators, write outputs and return the result.

Every job takes a SparkSession and an input directory. Jobs that write also take ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir``. The files in ``sql`` are equivalent DuckDB
queries, used as reference implementations in the tests.
"""
