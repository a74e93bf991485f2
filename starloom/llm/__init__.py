"""Operators for preparing language-model training text: deduplication, filtering, mixing, encoding.

Each module holds one operator with a general interface, and the job that applies it to a folder of
tables. Nothing outside this package depends on it.
"""
