"""Date helpers for text dates (``yyyyMMdd``) and survey timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yyyymmdd_to_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; anything else (for example ``-1``) gives NULL."""
    return F.try_to_date(_c(c), "yyyyMMdd")


def date_to_yyyymmdd(c: Column | str) -> Column:
    return F.date_format(_c(c), "yyyyMMdd")


# Survey tool timestamps: month/day/year hour:minute, month, day and hour with one or
# two digits, a four-digit year and two-digit minutes, like "2/9/2026 7:51".
_SURVEY_TIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})$"


def parse_survey_time(c: Column | str) -> Column:
    """Survey timestamp text to a ``yyyyMMdd`` string; invalid text gives NULL.

    The shape is checked with a regular expression first, then the parts are
    assembled and validated with ``try_to_timestamp``, so impossible dates
    (February 30th, hour 25) are NULL too.
    """
    s = _c(c)
    parts = [F.regexp_extract(s, _SURVEY_TIME, i) for i in range(1, 6)]
    canonical = F.format_string(
        "%04d-%02d-%02d %02d:%02d",
        parts[2].cast("int"), parts[0].cast("int"), parts[1].cast("int"), parts[3].cast("int"),
        parts[4].cast("int"))
    ts = F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd HH:mm"))
    ok = s.rlike(_SURVEY_TIME)
    return F.when(ok, F.date_format(ts, "yyyyMMdd"))


def weekday_number(d: Column, iso: bool = False) -> Column:
    """Sunday = 1 .. Saturday = 7 by default; Monday = 1 .. Sunday = 7 when ``iso``."""
    return (F.weekday(d) + 1) if iso else F.dayofweek(d)
