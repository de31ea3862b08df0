"""Predefined queries over a directory of tables.

Each query takes a SparkSession, the data directory and optional ``Params``, and returns a DataFrame.
Queries that persist data write to a new subdirectory of the cluster's shared directory; the underlying
jobs accept any target. ``sql/`` contains the reference SQL used to test each query with an exact result.
"""
