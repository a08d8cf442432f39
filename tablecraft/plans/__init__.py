"""Analytic jobs. Each public job is a function ``(spark, base_dir) -> DataFrame``
that reads the raw tables under ``base_dir``. Jobs with an exact SQL statement
of their result carry it beside them as a ``*_SQL`` constant (DuckDB dialect,
tables registered as views under their own names); the tests compare the two.
"""
