"""Tolerant parsers for the text fields of the raw feeds.

Each parser first checks the exact shape with a regular expression and only
then casts, so malformed values become NULL instead of failing an ANSI-mode
query, and the result never depends on the session time zone.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text with an optional sign: "12", "-5", "7.50", ".5". No exponent, no NaN.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
HOUR_PERIOD = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}$"
REPORT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}$"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# ISO date-time with optional seconds, fraction and offset (Z, +HH:MM, +HHMM, +HH).
ISO_INSTANT = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)"
    r"(Z|z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)


def ntz_literal(value: datetime) -> Column:
    """A TIMESTAMP_NTZ literal holding exactly the given wall-clock time."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_from_text(c) -> Column:
    """Decimal text to DOUBLE; empty, 'n/a', 'NaN', '-' and any other text give NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def hour_period_ts(c) -> Column:
    """'YYYY-MM-DDTHH' to the start of that hour (TIMESTAMP_NTZ), else NULL."""
    c = _col(c)
    return F.when(c.rlike(HOUR_PERIOD), c.try_cast("timestamp_ntz"))


def report_ts(c) -> Column:
    """'YYYY-MM-DD' + 'T' or space + 'HH:MM:SS' to TIMESTAMP_NTZ, else NULL."""
    c = _col(c)
    return F.when(c.rlike(REPORT_TIME), F.regexp_replace(c, " ", "T").try_cast("timestamp_ntz"))


def iso_date(c) -> Column:
    """'YYYY-MM-DD' to DATE, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def iso_instant_utc(c) -> Column:
    """ISO-8601 text to a UTC wall-clock TIMESTAMP_NTZ.

    The offset is applied (no offset means UTC); anything unparseable is NULL.
    """
    c = _col(c)
    local = F.regexp_extract(c, ISO_INSTANT, 1)
    zone = F.regexp_extract(c, ISO_INSTANT, 4)
    digits = F.regexp_replace(zone, "[^0-9]", "")
    sign = F.when(zone.startswith("-"), F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(
        F.length(digits) >= 2,
        sign
        * (
            F.substring(digits, 1, 2).cast("int") * 60
            + F.when(F.length(digits) == 4, F.substring(digits, 3, 2).cast("int")).otherwise(F.lit(0))
        ),
    ).otherwise(F.lit(0))
    parsed = local.try_cast("timestamp_ntz")
    return F.when(
        c.rlike(ISO_INSTANT),
        parsed - F.make_dt_interval(F.lit(0), F.lit(0), offset_minutes),
    )
