"""Operators for preparing language-model training data with Spark.

Each module holds one operator with its own general interface, and beside it
the job that applies it to whole tables.  Nothing outside this package imports it.
"""
