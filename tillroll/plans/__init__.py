"""Domain analyses: each is a function of DataFrames returning a DataFrame.

Every module also exposes ``<analysis>_job(spark, data_dir)`` wrappers that
read the raw Parquet tables and run the analysis with its default
parameters, and ``<ANALYSIS>_SQL`` constants: the same result written as
plain SQL over the raw tables, used by the tests as an independent check.
"""
