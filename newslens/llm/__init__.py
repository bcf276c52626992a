"""Operators that prepare text corpora for language-model training.

Every module holds one operator as functions over DataFrames; ``jobs`` binds them to the
corpus tables (``documents``, ``embeddings``, ``pages``, ``benchmark``, ``labels``) of a
data folder.
"""
