"""Preparation of text corpora for language-model training.

Each module holds one operator with a general interface and, below it, the
``run_*`` job that applies the operator to the Parquet tables of a folder.
Operators take DataFrames, read only the columns they are told about and
return new ones, so further columns of the input never clash with theirs.

Rows of a table are processed where Spark puts them; Python code sees Arrow
batches and works through them in pieces of bounded size.
"""
