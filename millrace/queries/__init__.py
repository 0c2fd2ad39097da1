"""Named queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that wrap a job or a stream run it end to end, writing to a new directory under ``spark.checkpoint.dir``.
The ``sql`` directory holds reference implementations of most queries, used as an independent check.
"""
