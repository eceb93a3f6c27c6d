"""Relational building blocks the jobs are composed of."""

from paddock.operators.keyed import (
    conflicting_versions,
    latest_per_key,
    lowest_per_key,
    split_conflicts,
)
from paddock.operators.ranking import rank_by_levels, top_k_with_ties

__all__ = [
    "conflicting_versions",
    "latest_per_key",
    "lowest_per_key",
    "split_conflicts",
    "rank_by_levels",
    "top_k_with_ties",
]
