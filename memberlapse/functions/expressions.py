"""Column expressions shared by the feature build and the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and are pushed into scans where Catalyst can.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used for great-circle distances.
EARTH_RADIUS_KM = 6371.0088


@dataclass(frozen=True)
class ObservationWindow:
    """An observation window ``[start, stop]``, both days inclusive."""

    start: dt.date
    stop: dt.date

    @classmethod
    def of(cls, start: str | dt.date, stop: str | dt.date) -> "ObservationWindow":
        return cls(as_date(start), as_date(stop))


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def shift_date_months(d: dt.date, months: int) -> dt.date:
    """Calendar month shift that clamps to the month's last day (29 Feb + 12 months = 28 Feb)."""
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    next_first = dt.date(year + (month == 12), month % 12 + 1, 1)
    last_day = (next_first - dt.timedelta(days=1)).day
    return dt.date(year, month, min(d.day, last_day))


def month_start_of(d: dt.date) -> dt.date:
    return d.replace(day=1)


def date_lit(d: str | dt.date) -> Column:
    return F.lit(as_date(d))


def zip5(c: Column | str) -> Column:
    """First five characters of a zip code; shorter values stay as they are, NULL stays NULL."""
    return F.substring(_col(c), 1, 5)


def month_key(c: Column | str) -> Column:
    """First six characters (``YYYYMM``) of a ``YYYYMMDD`` key's decimal text."""
    return F.substring(_col(c).cast("string"), 1, 6)


def between_inclusive(value: Column, low: Column, high: Column) -> Column:
    """``low <= value <= high``; a NULL bound or value never matches (the filter sees NULL)."""
    return (value >= low) & (value <= high)


def sphere_distance_km(lon1: Column | str, lat1: Column | str,
                       lon2: Column | str, lat2: Column | str,
                       radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle (haversine) distance between two points given in degrees.

    NULL when any coordinate is NULL. The haversine term is clamped to 1 only
    after the NULL test, since ``least(1, NULL)`` would be 1.
    """
    lo1, la1, lo2, la2 = (F.radians(_col(c)) for c in (lon1, lat1, lon2, lat2))
    h = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    any_null = (_col(lon1).isNull() | _col(lat1).isNull()
                | _col(lon2).isNull() | _col(lat2).isNull())
    return F.when(any_null, F.lit(None).cast("double")).otherwise(
        F.lit(2.0 * radius_km) * F.asin(F.sqrt(F.least(F.lit(1.0), h))))


def nominal_text(c: Column | str) -> Column:
    """A nominal value as text: integers become plain decimal text ('7', '-1', '999')."""
    return _col(c).cast("string")


def nan_to_null(c: Column | str) -> Column:
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
