"""Predefined queries over a directory of the standard tables. Each takes ``(spark, data_dir)``.

Queries that write files use a new scratch directory; call the underlying job to choose the output
path. The ``*_sql`` modules provide independent reference implementations in DuckDB SQL.
"""
