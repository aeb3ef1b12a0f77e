"""Whole jobs over a folder of tables.

Every job function takes ``(spark, base)`` where ``base`` is a folder (any
Hadoop path) holding the tables as ``<name>.parquet``, and returns the
report as a DataFrame; nothing is collected.  Optional parameters keep the
defaults of the annotation workflow.
"""
