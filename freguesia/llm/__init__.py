"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface and, beside it, the ``run_*`` job
that applies the operator to the tables ``documents`` or ``embeddings`` of a folder.
"""
