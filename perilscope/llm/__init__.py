"""Preparation of training text: counting, filtering, deduplicating, scoring and packing documents.

Every operator takes a DataFrame of documents with at least ``doc_id`` and ``text`` and
ignores columns it does not name.  A null text counts as an empty one.
"""
