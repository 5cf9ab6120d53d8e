"""Preparation of text corpora and embeddings for language-model training.

Each module holds one operation on tables of documents (``doc_id``, ``text``, ...)
or vectors (``vec_id``, ``embedding``, ``label``); ``queries`` applies them to the
tables of a source folder.  Nothing outside this package depends on it.
"""
