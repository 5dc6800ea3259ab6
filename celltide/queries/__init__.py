"""Predefined queries. Each is a function of `(spark, data_dir)` that reads the input tables and returns a DataFrame.

A query that wraps a job runs that job, including its validations, against an isolated lake in the scratch folder and
returns the published output.

Queries that can be expressed in SQL are followed by a `<QUERY_NAME>_SQL` constant. This is a reference implementation
in DuckDB SQL that is not optimized for scale; the tests compare each query's result against it.
"""
