"""Operators that prepare text corpora for language-model training.

Documents are rows of (doc_id, text, lang, source, n_chars). Each module holds
one operator with its own general interface and a job of (spark, location)
that applies it to a whole ``documents`` (or ``embeddings``) table.
"""
