"""Expose every job and report as `query(spark, data_dir)` over a directory of Parquet tables.

The input directory is never modified. Queries that write use a new temporary warehouse under
`spark.checkpoint.dir` and return the data written there. Queries expressible in plain SQL have
an equivalent DuckDB SQL constant defined next to them, and the tests compare the two results.
"""
