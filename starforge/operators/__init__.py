"""Generic DataFrame operators and data-quality checks."""

from starforge.operators.quality import (
    check_duplicates,
    check_non_negative,
    check_not_null,
    validate_table,
)

__all__ = [
    "check_duplicates",
    "check_non_negative",
    "check_not_null",
    "validate_table",
]
