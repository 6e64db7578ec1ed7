"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables. Queries that write data use a new lake under the session's
shared directory and return the data read back from it. Each module has a ``<module>_sql``
counterpart with DuckDB reference queries that the tests compare the results against.
"""
