"""Preparation of text corpora for training language models.

Every operator takes DataFrames and returns DataFrames; ``runs`` binds them to
a folder of tables. Nothing outside this package imports it.
"""
