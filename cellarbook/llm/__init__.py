"""Operators that prepare text corpora for language-model training.

Each operator takes a DataFrame of documents and returns it with one more
column (a struct, named by the caller) or, for pair results, a table of its
own. Python runs inside Arrow batches only; Spark partitions the work.
"""
