"""Operators that prepare text, web pages and conversations as training data.

Each module holds one operator with a general interface (DataFrame in,
DataFrame out, column names as arguments); ``jobs`` applies them to the tables
``documents``, ``pages``, ``embeddings``, ``benchmark``, ``labels`` and
``conversations`` of one folder.
"""
