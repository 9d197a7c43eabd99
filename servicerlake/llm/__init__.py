"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator: a function over DataFrames for general use, and
a runner ``name(spark, tables_dir)`` that applies it to the corpus tables.
"""
