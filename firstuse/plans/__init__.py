"""Predefined queries: each takes a Spark session and the source table directory, and returns rows.

A query runs a job or operator with fixed parameters. Any intermediate files are written to a new
directory under ``spark.checkpoint.dir``; call the job directly to choose the location.

Each ``*_sql`` module provides a DuckDB SQL reference implementation of its sibling module for tests.
"""
