"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames, reads only the columns it names (further
columns may have any name) and works on whole texts.
"""
