"""Operators that prepare a text corpus for training a language model.

They take a DataFrame of documents with a string ``text`` and, where they need one, an integer ``doc_id``.
Further columns may have any name. An operator that passes them on replaces those named like its results.
"""
