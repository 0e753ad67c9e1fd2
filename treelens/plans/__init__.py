"""Predefined queries. Each takes a SparkSession and the directory containing the tables, and returns a DataFrame.

Queries that write output use a new directory under `spark.checkpoint.dir`; call the underlying jobs to
choose the output path. Each `*_sql` module reproduces its sibling module's results in DuckDB SQL as a cross-check.
"""
