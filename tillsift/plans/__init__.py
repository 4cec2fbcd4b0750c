"""Analyses of orders and payments, grouped by subject.

Each analysis has a DataFrame transformation and a ``(spark, data_dir)`` entry point that runs it on
the tables in a data directory. The ``.sql`` file named after the entry point is a reference
implementation in plain DuckDB SQL, and the tests compare the two results.
"""
