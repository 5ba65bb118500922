"""Text and truncation of TIMESTAMP_NTZ values without the session time zone.

``date_format`` and ``date_trunc`` pass a TIMESTAMP_NTZ through the session
zone, which can shift wall-clock times that fall into a daylight-saving gap.
These helpers build the same results from the value's own fields, so they
are identical in every session zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English weekday names, Monday first (the order of ``weekday()``).
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _seconds(ts: Column) -> tuple[Column, Column]:
    full = F.date_part(F.lit("SECONDS"), ts)
    whole = F.floor(full).cast("int")
    micros = ((full - whole) * 1000000).cast("int")
    return whole, micros


def iso_micros_text(ts) -> Column:
    """'YYYY-MM-DDTHH:MM:SS.ffffff'."""
    ts = _col(ts)
    sec, micros = _seconds(ts)
    return F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d.%06d",
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), sec, micros,
    )


def compact_stamp(ts) -> Column:
    """'YYYYMMDD_HHMMSS'."""
    ts = _col(ts)
    sec, _ = _seconds(ts)
    return F.format_string(
        "%04d%02d%02d_%02d%02d%02d", F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), sec
    )


def hour_text(ts) -> Column:
    """'YYYY-MM-DDTHH'."""
    ts = _col(ts)
    return F.format_string("%04d-%02d-%02dT%02d", F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts))


def minute_text(ts) -> Column:
    """'YYYY-MM-DDTHH:MM:00'."""
    ts = _col(ts)
    return F.format_string("%04d-%02d-%02dT%02d:%02d:00", F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts))


def hour_start_text(ts) -> Column:
    """'YYYY-MM-DDTHH:00:00'."""
    ts = _col(ts)
    return F.format_string("%04d-%02d-%02dT%02d:00:00", F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts))


def truncate_to_hour(ts) -> Column:
    """The start of the value's hour, as TIMESTAMP_NTZ."""
    ts = _col(ts)
    return ts - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(ts), F.date_part(F.lit("SECONDS"), ts))


def weekday_name(ts) -> Column:
    """Full English weekday name of the value's date."""
    ts = _col(ts)
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.weekday(ts) + 1)
