"""Predefined queries that run the library's jobs with fixed settings on a set of input tables.

Each query takes ``(spark, sf_dir)`` and returns a DataFrame, where ``sf_dir`` is the input
directory. Queries that write tables or workbooks use a fresh workspace. Where a query can be
expressed in plain SQL, the equivalent statement is stored alongside it; see :mod:`.statements`.
"""
