"""Operators that prepare text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame, and a
``*_job`` function that reads whole tables from a folder and reports the operator's
result per document. Nothing outside this subpackage imports it.
"""
