"""Operators for preparing large text corpora: extraction, filtering, de-duplication, mixing and packing.

Each module holds one operator with a general interface on DataFrames; ``queries`` applies them to the
landed ``documents``, ``pages`` and ``embeddings`` tables.
"""
