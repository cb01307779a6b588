"""Predefined queries. Each takes a SparkSession and a directory of input tables and returns a DataFrame.

Queries that write output use a new scratch directory; call the jobs in `wakeline.plans` directly
to control the output path. Constants ending in `_SQL` hold the equivalent DuckDB SQL, which the
tests use as an independent reference implementation.
"""
