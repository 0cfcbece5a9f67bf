"""Operators that prepare text corpora for training language models.

Every operator is a function over DataFrames; ``queries`` applies each one to
a folder of tables.  Texts are always read whole.
"""
