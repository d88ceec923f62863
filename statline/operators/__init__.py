"""Reusable table operators: de-duplication, filters, rankings, unions, sketches."""

from statline.operators.relational import (
    bottom_k,
    conform,
    dedup_by_key,
    drop_total_rows,
    first_by_unique_id,
    ordinal_within,
    rank_within,
    row_count,
    sort_by,
    top_k,
    top_n_per_group,
    union_labelled,
    without_ids,
)

__all__ = [
    "bottom_k", "conform", "dedup_by_key", "drop_total_rows", "first_by_unique_id", "ordinal_within", "rank_within",
    "row_count", "sort_by", "top_k", "top_n_per_group", "union_labelled", "without_ids",
]
