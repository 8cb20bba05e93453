"""Operators for preparing large text corpora as training data.

Each module holds one operator with its own general interface (any DataFrame, column names as
arguments) and the job that applies it to a folder of tables.
"""
