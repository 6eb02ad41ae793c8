"""Hours, period labels and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridcube.functions._util import as_col


def hour_from_day_and_hour(day: Column | str, hour: Column | str) -> Column:
    """The day at the given hour as ``timestamp_ntz``; hour 24 is hour 0 of the next day.

    NULL when either is NULL or the hour is not 0-24.
    """
    d, h = as_col(day), as_col(hour)
    return F.when(h.between(0, 24), d.cast("date").cast("timestamp_ntz") + F.make_dt_interval(hours=h))


def truncate_to_hour(ts: Column | str) -> Column:
    """Minutes and seconds set to zero, staying ``timestamp_ntz`` (no time-zone shift)."""
    t = as_col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def month_label(ts: Column | str) -> Column:
    """Unpadded 'month/year', e.g. '3/2025'; the empty text for NULL."""
    t = as_col(ts)
    return F.concat_ws("/", F.month(t), F.year(t))


def week_label(ts: Column | str, iso_year: bool = False) -> Column:
    """Unpadded 'ISO week/year', the empty text for NULL.

    With ``iso_year=False`` the year is the calendar year, so 2024-12-30 (ISO week 1) is
    labelled '1/2024'; with ``iso_year=True`` it is the ISO week-numbering year ('1/2025').
    """
    t = as_col(ts)
    year = F.extract(F.lit("YEAROFWEEK"), t) if iso_year else F.year(t)
    return F.concat_ws("/", F.weekofyear(t), year)


def round_half_even(x: Column | str, scale: int = 2) -> Column:
    """Banker's rounding."""
    return F.bround(as_col(x), scale)


def safe_percentage(diff: Column | str, base: Column | str, scale: int = 2) -> Column:
    """``diff * 100 / base`` rounded half to even; 0.0 when the base is 0 or NULL."""
    d, b = as_col(diff), as_col(base)
    return F.when(b.isNull() | (b == 0), F.lit(0.0)).otherwise(F.bround(d * 100 / b, scale))
