"""Analyses over the landed tables: one module per data set.

Every public job takes ``(spark, root)`` where ``root`` is the folder holding the
tables as ``<name>.parquet``, and returns a lazy DataFrame.  Where a job's result is
fully determined, the module also carries the same question as DuckDB SQL over views
named after the tables; the test suite checks one against the other.
"""
