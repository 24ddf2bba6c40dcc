"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame of documents with at least ``doc_id`` (bigint) and ``text`` (string). Both columns may
contain duplicates and nulls; each operator documents how it handles them.
"""
