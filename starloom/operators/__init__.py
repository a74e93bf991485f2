"""Reusable distributed operators: surrogate keys, skew-safe ranking and joins, key audits,
sessionisation, connected components and approximate summaries."""

from starloom.operators.audits import duplicate_keys, orphan_keys
from starloom.operators.keys import ordered_dense_keys, with_dense_ids, with_unique_ids
from starloom.operators.skew import range_buckets, rank_within_groups

__all__ = [
    "duplicate_keys",
    "ordered_dense_keys",
    "orphan_keys",
    "range_buckets",
    "rank_within_groups",
    "with_dense_ids",
    "with_unique_ids",
]
