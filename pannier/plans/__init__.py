"""Built-in analyses of the standard tables.

Each analysis takes a SparkSession and a data directory and returns a DataFrame. Analyses that write
data also take an ``output`` directory, which defaults to a new one under the shared directory.
Each ``<name>_sql`` module contains the DuckDB reference queries for the analyses in ``<name>``.
"""
