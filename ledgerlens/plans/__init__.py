"""Queries and jobs, one module per subject.

Each takes a SparkSession and the `source` location of its input tables and returns its result as a DataFrame.
Those that also write tables or fitted state take an `output` directory, which defaults to a new directory
under `spark.checkpoint.dir`. A module named `<subject>_sql` contains the equivalent plain SQL queries, which
the tests run on DuckDB.
"""
