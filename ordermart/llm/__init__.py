"""Preparation of text corpora for language-model training, as Spark jobs.

Each module is one operator: a function from DataFrames to DataFrames that works on a table
of documents (or conversations) of any size.  ``queries`` holds the jobs that apply the
operators to a folder of tables and report one digest row per document.
"""
