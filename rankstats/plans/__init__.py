"""End-to-end jobs. Each takes a SparkSession and the folder holding the input tables.

SQL constants beside the jobs state the same results in DuckDB's dialect over tables registered
under their own names; the tests compare each job with its statement.
"""
