"""Preparation of text corpora for language-model training.

Each module holds one operator over a DataFrame of documents, conversations or
pages, and the job that applies it to a folder of tables.  Operators take
column names as arguments and return the document's key with their results, so
other columns of the input never clash with theirs.
"""
