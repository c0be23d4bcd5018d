"""Predefined queries. Each takes a SparkSession and the folder of input tables, and returns one DataFrame.

Queries use the default region and settings. Any output is written to a new folder under
``spark.checkpoint.dir``; to keep results, call the jobs in `adstrata.plans` with your own output folder.
"""
