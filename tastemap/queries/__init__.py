"""Predefined queries over a data folder of standard tables (see ``sources.tables`` and ``sources.lines``).

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to a new folder in the
shared scratch space. Where the result can be expressed in plain SQL, a DuckDB reference query is defined next
to the function, and the tests check that their results match.
"""
