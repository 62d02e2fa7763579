"""Day bounds and date-text parsing, all in UTC wall time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(value) -> dt.date | None:
    """The UTC calendar day of a date, datetime or ISO text; None stays None."""
    if value is None:
        return None
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text) if ("T" in text or " " in text or len(text) > 10) else dt.date.fromisoformat(text)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.date()
    if isinstance(value, dt.date):
        return value
    raise TypeError(f"not a date: {value!r}")


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal (constant-folded, so it reaches the Parquet scan)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def created_between(column: str, start=None, end=None) -> Column | None:
    """``column`` from 00:00 of start's UTC day to the end of end's UTC day; None if unbounded."""
    cond = None
    day0, day1 = utc_day(start), utc_day(end)
    c = F.col(column)
    if day0 is not None:
        cond = c >= ts_literal(day0)
    if day1 is not None:
        upper = c < ts_literal(day1 + dt.timedelta(days=1))
        cond = upper if cond is None else cond & upper
    return cond


def month_start(c: Column | str) -> Column:
    """First day of the UTC month, as a date."""
    c = F.col(c) if isinstance(c, str) else c
    return F.trunc(F.to_date(c), "month")


# ISO-8601 date or date-time as sent in a JSON body: YYYY-MM-DD, optionally followed by
# THH:MM[:SS[.fraction]] and a zone (Z or +HH:MM).  Groups: year, month, day, hour,
# minute, second, fraction, zone, sign, zone hours, zone minutes.
ISO_DATE = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|([+-])(\d{2}):?(\d{2}))?)?$"
)


def parse_iso_instant(text: Column | str) -> Column:
    """ISO-8601 text as a UTC wall-clock ``timestamp_ntz``; null when it is not a valid date.

    Text with a zone is shifted to UTC; text without one is taken as UTC.  Impossible
    calendar values (month 13, February 30) give null, never a rolled-over date.  The
    result does not depend on the session time zone.
    """
    text = F.col(text) if isinstance(text, str) else text

    def part(i: int) -> Column:
        return F.regexp_extract(text, ISO_DATE, i)

    def num(i: int, default: str = "0") -> Column:
        p = part(i)
        return F.when(p == "", F.lit(default)).otherwise(p).cast("int")

    frac = F.rpad(part(7), 6, "0").substr(1, 6)
    seconds = F.concat(F.when(part(6) == "", F.lit("0")).otherwise(part(6)), F.lit("."), frac).cast("decimal(16,6)")
    local = F.try_make_timestamp_ntz(num(1), num(2), num(3), num(4), num(5), seconds)
    sign = F.when(part(9) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = sign * (num(10) * 60 + num(11))
    return F.when(text.rlike(ISO_DATE), F.timestamp_add("MINUTE", -offset_minutes, local))


def repair_dates(df, columns: list[str], now):
    """Replace date text that is not a valid ISO-8601 date or date-time by ``now``, as timestamps."""
    for c in columns:
        df = df.withColumn(c, F.coalesce(parse_iso_instant(F.col(c)), ts_literal(now)))
    return df
