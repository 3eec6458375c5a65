"""Preparation of text corpora for training language models, as Spark jobs.

Every operator takes DataFrames and returns a DataFrame. ``jobs`` applies each
to the corpus tables of a folder; the modules hold the operators themselves.
"""
