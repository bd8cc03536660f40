"""Spark jobs. Each takes a session and an input data directory, and returns a DataFrame.

Jobs that write also take an output directory. If it is omitted, they write to a new directory
under ``spark.checkpoint.dir``, so the call acts as a dry run.
"""
