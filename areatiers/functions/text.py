"""Text checks for dirty landed columns, as built-in regular expressions.

Java's ``$`` also matches before a final line break, so patterns end with ``\\z``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_digits(c: Column | str, length: int | None = None) -> Column:
    """True when the text is ASCII digits only (exactly ``length`` of them if given)."""
    count = "+" if length is None else "{%d}" % length
    return _col(c).rlike(r"^[0-9]" + count + r"\z")


def decimal_text(c: Column | str) -> Column:
    """True for an optional minus, digits, and optionally a dot and digits; nothing else."""
    return _col(c).rlike(r"^-?[0-9]+(\.[0-9]+)?\z")


def strip_space(c: Column | str) -> Column:
    """The text without leading or trailing white space of any kind."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


# A decimal number as text: sign, digits with an optional fraction, optional exponent.
_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def number_or_nan(c: Column | str, to: str = "float") -> Column:
    """The nearest ``to`` value of a number written as text, ignoring surrounding space.

    'NaN' gives NaN; empty, null or any other text gives null, never an error, whatever
    the session's ANSI setting.
    """
    text = strip_space(c)
    return (
        # Most values have no space around them, and looking for it takes longer than all else.
        F.when(_col(c).rlike(_NUMBER), _col(c).try_cast(to))
        .when(text == "NaN", F.lit(float("nan")).cast(to))
        .when(text.rlike(_NUMBER), text.try_cast(to))
    )
