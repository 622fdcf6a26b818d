"""Operators that clean, label and encode text corpora for language-model training.

Each module holds one operator with a general DataFrame interface and the job
that applies it to a whole ``documents`` (or ``embeddings``) table. Nothing
outside this subpackage imports it.
"""
