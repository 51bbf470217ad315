"""Preparation of text corpora for language models: cleaning, de-duplication, mixing, encoding and search.

Each module holds one operation as ``DataFrame -> DataFrame`` functions with a
general interface, and below it the query that applies the operation to the
tables of an input folder. Nothing else in the library imports this subpackage.
"""
