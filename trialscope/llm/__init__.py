"""Preparing a text corpus for language-model training.

Each module holds one operator over a documents table (``doc_id, text, lang,
source, n_chars``), a crawled-pages table or an embeddings table, and the
query that applies it to a folder of such tables. Nothing else in the library
imports this package.
"""
