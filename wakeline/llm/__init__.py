"""Corpus preprocessing for language model training.

Every operator takes a DataFrame with `doc_id` and `text` and ignores columns that it does not reference.
"""
