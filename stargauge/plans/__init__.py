"""Predefined Spark jobs.

Most take a SparkSession and the input table directory, and return a DataFrame. Jobs that write results also
take an ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. Each module has a
companion ``<module>_sql`` with the DuckDB reference queries that the tests compare its results against.
"""
