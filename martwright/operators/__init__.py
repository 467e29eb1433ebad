"""Generic table operators: key numbering, merges, favourites and table rules."""

from martwright.operators.constraints import check_constraints, violating_rows
from martwright.operators.keys import assign_keys, max_key
from martwright.operators.merge import (
    UpsertResult,
    changed_null_safe,
    existing_rows,
    new_rows,
    pick_first,
    update_rows,
    upsert,
)
from martwright.operators.ranking import rank_within, tied_top, top_per_group

__all__ = [
    "UpsertResult",
    "assign_keys",
    "changed_null_safe",
    "check_constraints",
    "existing_rows",
    "max_key",
    "new_rows",
    "pick_first",
    "rank_within",
    "tied_top",
    "top_per_group",
    "update_rows",
    "upsert",
    "violating_rows",
]
