"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (or pages) and the
job that applies it to the tables of a folder. Nothing outside this
subpackage imports it.
"""
