"""Named queries: end-to-end plans that read a data directory and produce a result.

Each takes ``(spark, data_dir)`` and optional parameters, and returns a DataFrame. Queries that
run a job write to scratch space unless they are given a ``target_path``, so the data directory is
never modified. If a result, or the exact values behind an estimate, can be expressed in plain SQL,
the DuckDB statement is stored next to the query in a ``.sql`` file.
"""
