"""Query jobs: each function takes ``(spark, tables_dir)`` and returns the job's result DataFrame.

DuckDB SQL next to a job (``*_SQL`` constants) states the same result for DuckDB over the same tables and
is used by the tests as an independent check.
"""
