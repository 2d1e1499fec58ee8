"""Operators that prepare text corpora for training language models.

Each module holds one operator, as functions of DataFrames. A caller names the
columns only where an operator says so; otherwise documents have ``doc_id`` and
``text``. Other columns are ignored, whatever their names.
"""
