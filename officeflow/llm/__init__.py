"""Preparing text for language-model training: scoring, de-duplication, cleaning, packing.

Every module holds one operator.  Its functions take and return DataFrames, and
the function ending in ``_job`` applies the operator to the tables of a folder.
Python on the executors needs this package, so ship it with ``--py-files``.
"""
