"""Predefined queries over a folder of shop tables, each a function of ``(spark, folder)``.

Queries only pass tables to operators or jobs, and any writes go to a scratch folder. Where the
result can be expressed in plain SQL, the same module defines a reference query, ``<NAME>_SQL``.
The reference SQL uses the DuckDB dialect and is not optimized; tests compare the two results.
"""
