"""Calendar parts of timestamps in UTC, whatever the session time zone.

Computed from the instant's microseconds since the epoch, so a session set
to another zone still groups by UTC calendar days and months.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.operators.ordering import as_column

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str | Column) -> Column:
    micros = F.unix_micros(as_column(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: str | Column) -> Column:
    """First day of the UTC calendar month."""
    return F.trunc(utc_date(ts), "month")
