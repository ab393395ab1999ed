"""Column expressions shared by the operators; all are built-in Spark expressions."""

from areatiers.functions.geography import area, normalize_state, in_state, state_of
from areatiers.functions.quality import passes, in_scope, product_rank, scoped_rank
from areatiers.functions.text import ascii_digits, decimal_text, strip_space, number_or_nan

__all__ = [
    "area", "normalize_state", "in_state", "state_of",
    "passes", "in_scope", "product_rank", "scoped_rank",
    "ascii_digits", "decimal_text", "strip_space", "number_or_nan",
]
