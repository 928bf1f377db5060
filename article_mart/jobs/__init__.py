"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

A job reads the tables it needs from ``<folder>/<name>.parquet``, builds its
plan from the operators of this package and returns the result DataFrame.
Jobs that publish data write under a fresh run folder inside the cluster's
shared folder (``spark.checkpoint.dir``) and return what they read back.
"""
