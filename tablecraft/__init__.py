"""tablecraft: DataFrame-in, DataFrame-out analytics jobs on Apache Spark.

The package groups its work by layer:

* ``sources``   -- typed table readers and file round trips (CSV, LIBSVM, text).
* ``functions`` -- column expressions shared by many jobs (tokenizers, validity rules).
* ``operators`` -- reusable relational, statistical, graph, text, metric and model
  operators that take DataFrames and column names and return DataFrames.
* ``plans``     -- the analytic jobs themselves, one function of
  ``(spark, base_dir)`` per job, each reading the raw tables under ``base_dir``.
* ``streaming`` -- Structured Streaming jobs over the post feed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
