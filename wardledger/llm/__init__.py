"""Corpus preparation for language model training: filtering, deduplication, search and packing.

Nothing else in the library imports this subpackage. Its README describes each operator.
"""
