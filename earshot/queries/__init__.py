"""Predefined queries over a warehouse folder. Each takes `(spark, folder)` and returns a DataFrame.

Queries that write files use scratch space; call `earshot.plans` directly to set the output path. Where
present, a `<QUERY>_SQL` constant holds the equivalent DuckDB SQL, and the tests compare the two results.
"""
