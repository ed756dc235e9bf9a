"""Preparing text corpora for training language models.

Extraction of main text from web pages, exact and near-duplicate removal,
language identification, quality, toxicity and URL filters, removal of
benchmark passages, mixing of sources and sharding. Every operator takes and
returns DataFrames; none keeps more than a model or a bounded sample outside
Spark's own partitions.
"""
