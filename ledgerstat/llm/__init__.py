"""Operators that prepare text corpora for training language models.

Each module holds one operator, a function from DataFrames to a DataFrame
with its own parameters, and a short ``*_query(spark, root)`` function that
applies it to the tables of a folder. Nothing else in the library depends on
this subpackage.
"""
