"""Time arithmetic on timestamps without time zone.

Differences are taken on the NTZ values themselves, so the session time zone
and clock changes never affect them.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def seconds_between(later: Column, earlier: Column) -> Column:
    """Exact seconds from ``earlier`` to ``later`` as decimal(20,6)."""
    return (later - earlier).cast("decimal(20,6)")


def seconds_double(later: Column, earlier: Column) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, microseconds included."""
    return seconds_between(later, earlier).cast("double")


def times_in_order(first: Column, *then: Column) -> Column:
    """A time, or two, as one number that sorts like them in turn, missing times first."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    # No time is as far as 10^13 seconds from the epoch.
    numbers = [F.coalesce(seconds_between(time, epoch), F.lit(-(10**13)).cast("decimal(20,6)")) for time in (first, *then)]
    return numbers[0] if not then else numbers[0] * F.lit(10**14).cast("decimal(15,0)") + numbers[1]


def interval_seconds(interval: Column) -> Column:
    """A day-time interval as seconds (double)."""
    return interval.cast("decimal(20,6)").cast("double")


def gap_minute(later: Column, earlier: Column) -> Column:
    """Whole minutes between two times: seconds rounded half up, then floored to minutes.

    A gap of 899.5 seconds is 15 minutes; 899.499999 seconds is 14.
    """
    secs = seconds_between(later, earlier)
    return F.floor((secs + F.lit(0.5).cast("decimal(2,1)")) / F.lit(60)).cast("int")


# Slice index given to rows without a time.
NULL_CHUNK = -(2**40)


def time_chunk(ts: Column, seconds: int) -> Column:
    """Index of the ``seconds``-long slice of time holding ``ts``, never NULL.

    Computed on the NTZ value itself, so it does not depend on the session
    time zone; NULL times fall into one slice of their own.
    """
    since_epoch = seconds_between(ts, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.coalesce(F.floor(since_epoch / F.lit(seconds)).cast("bigint"), F.lit(NULL_CHUNK).cast("bigint"))


def hour_start(ts: Column) -> Column:
    """``ts`` truncated to the hour, as a timestamp without time zone (no zone involved)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def millisecond_start(ts: Column) -> Column:
    """``ts`` cut down to the millisecond, without involving a time zone."""
    return ts - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), ts) % F.lit(0.001).cast("decimal(4,3)"))


def week_start(ts: Column) -> Column:
    """Monday on or before the date of ``ts``."""
    return F.date_sub(F.next_day(F.to_date(ts), "Mon"), 7)
