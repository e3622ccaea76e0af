"""Every job and report, exposed as a function that takes a SparkSession and a data directory.

A query reads the directory's tables (see ``civitally.sources.dataset``) and returns a DataFrame.
Queries that write use their own scratch warehouse. Where SQL can reproduce a result exactly, the
adjacent ``<NAME>_SQL`` constant holds the DuckDB reference query, and the tests compare the two.
"""
