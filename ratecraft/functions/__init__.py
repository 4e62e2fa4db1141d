"""Column expressions shared by the operators."""

from ratecraft.functions.columns import (
    canonical_action,
    holdout_hash,
    is_valid_rating,
    rejection_reason,
    round9,
    valid_rating_filter,
)
from ratecraft.functions.ranking import dense_index, first_per_key, global_position

__all__ = [
    "canonical_action",
    "dense_index",
    "first_per_key",
    "global_position",
    "holdout_hash",
    "is_valid_rating",
    "rejection_reason",
    "round9",
    "valid_rating_filter",
]
