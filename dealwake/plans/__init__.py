"""Predefined queries over a directory of input tables.

Every query takes ``(spark, data_dir)`` and returns a DataFrame; the input directory is never modified. Queries
that run a job store its output in a new warehouse under ``spark.checkpoint.dir``. Pass a dedicated ``root``
instead to make each call resume where the previous one finished or was interrupted.

Each ``*_sql`` module defines the expected results of its sibling module in DuckDB SQL, and the tests compare the two.
"""
