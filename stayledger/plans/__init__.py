"""Batch job entry points.

Every job takes a SparkSession and an input directory, and returns its result as a DataFrame. The directory
contains ``<name>.parquet`` tables or another job's output. Jobs that write also take an ``output_dir``, which
defaults to a new directory under ``spark.checkpoint.dir`` that exists until the application ends. If the output
directory already contains tables, the job resumes from them and reads only its feed from the input directory.
"""
