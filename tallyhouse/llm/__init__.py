"""Operators for preparing language-model training text at scale.

Each module is one operator: a function over DataFrames with its own general interface and,
beside it, a function ``(spark, data_dir)`` that applies it to a whole table of a data folder.
"""
