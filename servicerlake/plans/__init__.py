"""The jobs of the warehouse, each a DataFrame plan over the landing tables.

Every job has a DataFrame-level core (``*_frame``) that takes input
DataFrames and parameters, and a runner with the signature
``(spark, tables_dir, **parameters)`` that reads the landing tables and applies
sensible defaults.
"""
