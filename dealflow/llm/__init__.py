"""Preparation of language-model training data: filters, deduplication, formatting, packing, archives.

Each module holds one operator on DataFrames; ``queries`` applies them to the
tables ``documents``, ``pages``, ``labels`` and ``benchmark`` of a data folder.
Nothing else in the library imports this subpackage.
"""
