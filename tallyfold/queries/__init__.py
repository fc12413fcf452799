"""Predefined queries over a folder of patient tables.

Each query takes a SparkSession and a folder with one ``<table>.parquet`` per table, and returns a DataFrame. Queries
that run a job write its outputs to a new scratch folder. The ``*_sql`` modules provide DuckDB SQL equivalents of the
queries that have exact results.
"""
