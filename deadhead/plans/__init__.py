"""Batch jobs. Each takes a session and a source of dispatch tables, and returns a DataFrame.

Beside each module ``x`` lies ``x_sql``, which states the same results in plain DuckDB SQL. The tests
compare the two.
"""
