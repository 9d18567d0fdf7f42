"""Timestamps parsed from ISO text, and UTC calendar days.

Results never depend on the session time zone: text without an offset is
read as UTC, and days are UTC calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlane.functions._col import as_col

_DATE = r"\d{4}-\d{2}-\d{2}"
_TIME = r"\d{2}:\d{2}:\d{2}(\.\d{1,9})?"
_ZONE = r"(Z|[+-]\d{2}:?\d{2})"

DATE_ONLY = f"^{_DATE}$"
LOCAL_DATETIME = f"^{_DATE}[T ]{_TIME}$"
ZONED_DATETIME = f"^{_DATE}[T ]{_TIME}{_ZONE}$"
# ISO text may leave out the seconds, and the minutes of an offset.
NO_SECONDS = rf"^({_DATE}[T ]\d{{2}}:\d{{2}})((?:Z|[+-]\d{{2}}(?::?\d{{2}})?)?)$"
SHORT_OFFSET = rf"^({_DATE}[T ]{_TIME}[+-]\d{{2}})$"

MICROS_PER_DAY = 86_400_000_000


def parse_utc_timestamp(text: Column | str) -> Column:
    """ISO-8601 text to a timestamp; NULL for anything else.

    `Z` or an offset gives that instant, a date and time without one is UTC,
    and a date alone is midnight UTC. Impossible dates, junk, `n/a` and empty
    text give NULL rather than an error, whatever the ANSI setting.
    """
    s = as_col(text)
    zoned = F.when(s.rlike(ZONED_DATETIME), s)
    local = F.when(s.rlike(LOCAL_DATETIME), F.concat(s, F.lit("Z")))
    date_only = F.when(s.rlike(DATE_ONLY), F.concat(s, F.lit("T00:00:00Z")))
    return F.coalesce(zoned, local, date_only, _completed(s)).try_cast("timestamp")


def _completed(s: Column) -> Column:
    """Text without seconds or with an hour-only offset, with both written out in UTC form."""
    timed = F.regexp_replace(s, NO_SECONDS, "$1:00$2")
    zoned = F.regexp_replace(timed, SHORT_OFFSET, "$1:00")
    return F.when(zoned.rlike(ZONED_DATETIME), zoned).when(zoned.rlike(LOCAL_DATETIME), F.concat(zoned, F.lit("Z")))


def utc_day_number(ts: Column | str) -> Column:
    """Days since 1970-01-01 of the instant's UTC calendar date (bigint)."""
    return F.floor(F.unix_micros(as_col(ts)) / F.lit(MICROS_PER_DAY))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))
