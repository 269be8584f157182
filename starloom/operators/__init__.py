"""Reusable DataFrame operators the table builders are made of."""

from starloom.operators.allocation import allocate_proportionally, group_total
from starloom.operators.dedupe import key_conflicts
from starloom.operators.joins import (
    decode_map, default_member_lookup, effective_dated_join, effective_intervals, effective_value,
    normalized_lookup, spread_lookup, top1_join, top1_per_key,
)
from starloom.operators.keys import (
    dense_key, grouped_surrogate_key, line_number, surrogate_key,
)
from starloom.operators.partitions import deal_by_key
from starloom.operators.sets import add_default_member, missing_keys

__all__ = [
    "add_default_member", "allocate_proportionally", "deal_by_key", "decode_map",
    "default_member_lookup", "dense_key", "effective_dated_join", "effective_intervals", "effective_value",
    "group_total", "grouped_surrogate_key", "key_conflicts", "line_number", "missing_keys",
    "normalized_lookup", "spread_lookup", "surrogate_key", "top1_join", "top1_per_key",
]
