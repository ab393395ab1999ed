"""Times in UTC, whatever the session time zone."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_HAS_ZONE = re.compile(r"(Z|[+-]\d\d:?\d\d)$")


def utc_instant(value: str | dt.datetime) -> Column:
    """A timestamp literal; text or a naive datetime without a zone is read as UTC."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        value = value.isoformat()
    text = str(value).strip()
    if not _HAS_ZONE.search(text):
        text += "Z"
    return F.lit(text).cast("timestamp")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(F.to_utc_timestamp(col, F.current_timezone()))


def utc_month(ts: Column | str) -> Column:
    """The UTC calendar month of a timestamp as text 'YYYY-MM'."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.to_utc_timestamp(col, F.current_timezone()), "yyyy-MM")
