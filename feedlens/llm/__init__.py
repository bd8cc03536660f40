"""Prepare text for training language models: filter, deduplicate, decontaminate, encode, pack.

Documents are DataFrames with an integer ``doc_id`` column and a ``text`` column. Nothing else in
the library depends on this package.
"""
