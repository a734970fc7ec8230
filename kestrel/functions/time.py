"""Calendar and clock expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day number of 1970-01-01 when 0001-01-01 is day 1 (proleptic Gregorian calendar).
ORDINAL_OF_UNIX_EPOCH = 719163

# A 12-hour clock: hour 1-12, two-digit minutes and seconds, then AM or PM.
CLOCK_12H_PATTERN = r"^(1[0-2]|[1-9]):([0-5][0-9]):([0-5][0-9]) (AM|PM)$"
# A day written dd-MM-yyyy.
DAY_DMY_PATTERN = r"^([0-9]{2})-([0-9]{2})-([0-9]{4})$"


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space of any kind (``trim`` only removes blanks)."""
    return F.regexp_replace(col, r"^\s+|\s+\z", "")


def date_ordinal(date: Column) -> Column:
    """Days since 0001-01-01 plus one, as Python's ``date.toordinal``."""
    return (F.unix_date(date) + F.lit(ORDINAL_OF_UNIX_EPOCH)).cast("int")


def date_from_ordinal(ordinal: Column) -> Column:
    return F.date_from_unix_date(ordinal - F.lit(ORDINAL_OF_UNIX_EPOCH))


def compose_day_clock(day_text: Column, clock: Column) -> Column:
    """Zone-free timestamp from ``dd-MM-yyyy`` day text and a ``h:mm:ss AM`` clock.

    Surrounding white space is ignored; any other deviation (empty, NULL, hour 25,
    an impossible date) gives NULL instead of failing the job.
    """
    day = strip_ws(day_text)
    clk = strip_ws(clock)
    valid = day.rlike(DAY_DMY_PATTERN) & clk.rlike(CLOCK_12H_PATTERN)

    def part(text: Column, pattern: str, idx: int) -> Column:
        return F.regexp_extract(text, pattern, idx).try_cast("int")

    hour12 = part(clk, CLOCK_12H_PATTERN, 1)
    pm = F.regexp_extract(clk, CLOCK_12H_PATTERN, 4) == F.lit("PM")
    hour24 = hour12 % 12 + F.when(pm, F.lit(12)).otherwise(F.lit(0))
    ts = F.try_make_timestamp_ntz(
        part(day, DAY_DMY_PATTERN, 3),
        part(day, DAY_DMY_PATTERN, 2),
        part(day, DAY_DMY_PATTERN, 1),
        hour24,
        part(clk, CLOCK_12H_PATTERN, 2),
        part(clk, CLOCK_12H_PATTERN, 3),
    )
    return F.when(valid, ts)


def calendar_fields(ts: Column) -> dict[str, Column]:
    """Year, month, day, hour, day of year and ``yyyy-MM-dd`` text of a timestamp."""
    return {
        "year": F.year(ts),
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "hour": F.hour(ts),
        "day_of_year": F.dayofyear(ts),
        "date_text": F.date_format(ts, "yyyy-MM-dd"),
    }


def epoch_seconds_to_ntz(seconds: Column) -> Column:
    """Zone-free UTC time of whole epoch seconds, independent of the session time zone."""
    return F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def to_event_time(text: Column, fmt: str = "dd-MM-yyyy HH:mm") -> Column:
    """Zone-free timestamp parsed from text in ``fmt``; unparsable text gives NULL.

    The lenient parse only validates; the value is parsed straight into a zone-free
    timestamp, so wall times in a daylight-saving gap of the session zone stay as written.
    """
    t = strip_ws(text)
    return F.to_timestamp_ntz(F.when(F.try_to_timestamp(t, F.lit(fmt)).isNotNull(), t), F.lit(fmt))
