"""Preparing text corpora for training language models.

Every operator takes and returns DataFrames, reads only the columns it names and
does its work in Spark tasks of bounded memory.
"""
