"""Column expressions built only from Spark's built-in functions."""

from starforge.functions.scalars import (
    calendar_parts,
    comment_key,
    count_list_items,
    normalize_text,
    parse_age,
    parse_iso_time,
    split_fields,
    surrogate_key,
    trim_space,
)
from starforge.functions.repair import repair_comment_lists, repair_reaction_maps

__all__ = [
    "calendar_parts",
    "comment_key",
    "count_list_items",
    "normalize_text",
    "parse_age",
    "parse_iso_time",
    "repair_comment_lists",
    "repair_reaction_maps",
    "split_fields",
    "surrogate_key",
    "trim_space",
]
