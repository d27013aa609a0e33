"""Operators that prepare text corpora for training language models.

Every operator takes and returns Spark DataFrames and is usable on its own;
``queries`` holds the ready-made jobs over the corpus tables.
"""
