"""Ready-to-run jobs: each takes a SparkSession and the folder holding the source
tables, reads what it needs and returns its result as a DataFrame.

Modules that state a job's result in SQL keep that SQL beside the job as a
``*_SQL`` constant, written for DuckDB over the same tables (registered as
views under their table names); the tests compare both.
"""
