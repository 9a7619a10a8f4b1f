"""Jobs and predefined queries, one package per dataset.

A job reads from and writes to the given paths. A query is a function that takes a SparkSession and
a directory of Parquet tables. Where equivalent SQL exists, it is stored alongside the query under
the same name.
"""
