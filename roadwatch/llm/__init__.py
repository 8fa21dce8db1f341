"""Preparation of text corpora for training language models.

Each module holds one operator that works on columns or tables of any
origin; ``jobs`` applies them to a corpus folder (``documents``, ``pages``,
``labels`` and ``embeddings``).
"""
