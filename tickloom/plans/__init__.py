"""Batch jobs, grouped by domain.

A job is a function of ``(spark, data_dir)`` that only wires up inputs and outputs. The logic lives in
a transformation defined above it, which takes DataFrames and tables and can be reused on other data.
"""
