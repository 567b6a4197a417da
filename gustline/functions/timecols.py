"""Time columns that do not depend on the session time zone.

Report times are UTC wall-clock text, so they are held as TIMESTAMP_NTZ.
``date_trunc`` on such a value still goes through the session zone, so hour
bucketing is done with whole hours since the epoch instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Report time text: yyyy-MM-ddTHH:mm:ss and nothing else.
REPORT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"



def epoch_ntz() -> Column:
    """1970-01-01 00:00 as a TIMESTAMP_NTZ."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def report_time(date_text: Column) -> Column:
    """Parse report time text into a UTC TIMESTAMP_NTZ, NULL for a bad shape or an impossible date."""
    return F.when(date_text.rlike(REPORT_TIME_PATTERN), date_text.try_cast("timestamp_ntz"))


def hour_index(ts: Column) -> Column:
    """Whole hours since 1970-01-01 00:00 UTC (a long), for range windows and joins."""
    return F.unix_date(F.to_date(ts)).cast("long") * 24 + F.hour(ts)


def hour_from_index(idx: Column) -> Column:
    """The TIMESTAMP_NTZ at the start of an hour index."""
    return F.timestamp_add("HOUR", idx, epoch_ntz())


def epoch_micros_ntz(ts: Column) -> Column:
    """Microseconds since the epoch of a UTC TIMESTAMP_NTZ."""
    return F.timestamp_diff("MICROSECOND", epoch_ntz(), ts)


def epoch_micros_instant(ts: Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP (an instant)."""
    return F.unix_micros(ts)


def season(month: Column) -> Column:
    """Meteorological season of a month number: DJF, MAM, JJA or SON."""
    return (
        F.when(month.isin(12, 1, 2), "DJF")
        .when(month.isin(3, 4, 5), "MAM")
        .when(month.isin(6, 7, 8), "JJA")
        .when(month.isin(9, 10, 11), "SON")
    )


def hours_in_year(year: Column) -> Column:
    """8784 for a leap year, else 8760."""
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return F.when(leap, F.lit(8784)).otherwise(F.lit(8760))
