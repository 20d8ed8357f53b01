"""Operators for preparing text corpora for training language models.

Each module holds one operator on DataFrames and one ``(spark, folder)``
function that applies it to a whole table of the folder.
"""
