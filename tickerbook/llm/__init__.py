"""Operators that prepare text corpora for language-model training.

Each module works on its own: a function that takes DataFrames and returns
DataFrames, and at its end the ready-to-run job on a folder of tables.
"""
