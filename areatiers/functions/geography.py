"""Area keys: an ancestor area's GEOID is a prefix of its descendants' GEOIDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from areatiers.config import level_length


def area(geoid: Column | str, level: str) -> Column:
    """The first n characters of ``geoid`` for ``level``.

    A shorter key is kept whole and null stays null; nothing is trimmed or padded, so
    a malformed key lands in an area of its own rather than in a neighbour.
    """
    col = F.col(geoid) if isinstance(geoid, str) else geoid
    return F.substring(col, 1, level_length(level))


def state_of(geoid: Column | str) -> Column:
    """The two-character state code that starts a key."""
    col = F.col(geoid) if isinstance(geoid, str) else geoid
    return F.substring(col, 1, 2)


def area_order(geoid: str) -> Column:
    """A number that orders keys of digits as their text does, which Spark sorts in half the time.

    Keys that differ only after 18 digits or by zeros at the end are equal; other text is null.
    """
    return F.rpad(F.col(geoid), 18, "0").try_cast("long")


def normalize_state(code: str | int) -> str:
    """A state code as two digits: ``1``, ``'1'`` and ``'01'`` all give ``'01'``."""
    text = str(code).strip()
    if not text.isdigit() or not text.isascii() or len(text) > 2:
        raise ValueError(f"a state code is one or two digits, got {code!r}")
    return text.zfill(2)


def in_state(geoid: Column | str, code: str | int) -> Column:
    """True when the key starts with the state's code.

    ``startswith`` is pushed down to Parquet scans as a prefix filter, where a cast of a
    substring would not be; a null key is dropped by a filter on this predicate.
    """
    col = F.col(geoid) if isinstance(geoid, str) else geoid
    return col.startswith(normalize_state(code))
