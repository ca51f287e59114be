"""Predefined queries: each takes a session and a folder of Parquet tables, and returns a DataFrame.

Queries that persist data write to `output`, which defaults to a new folder in shared storage. Where
a result can be expressed in SQL, a `*_SQL` constant next to the query provides an independent
DuckDB reference implementation; the tests compare the two.
"""
