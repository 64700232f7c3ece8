"""Batch jobs. Each job takes a SparkSession and the path of a dataset or an export.

A job reads its tables, applies operators, commits all of its changes as a single version, and
returns its result as a DataFrame. The accompanying `*_sql` modules compute the same results in
plain SQL over the exported tables, and the tests use them as reference implementations.
"""
