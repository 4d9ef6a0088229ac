"""Batch jobs and reports, organized by domain.

Jobs take DataFrames, paths and settings. The modules also provide predefined queries with the signature
``query(spark, data_dir)``, which run a job on a directory of input tables and write any output to a
new workspace. Queries that can be expressed in DuckDB have an equivalent .sql file with the same name.
"""
