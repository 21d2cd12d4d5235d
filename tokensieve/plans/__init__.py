"""Batch jobs.

Every job takes a SparkSession and a ``source`` directory and returns a DataFrame. Jobs that write tables also take an
``output`` directory, where they resume from the tables written by previous runs. If it is omitted, they do a trial
run that writes to a new directory under ``spark.checkpoint.dir``.
"""
