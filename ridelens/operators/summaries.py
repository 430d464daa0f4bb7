"""Per-session and per-entity summaries of events.

All are plain aggregations; Spark combines partial aggregates on the map side,
so a large session or entity never has to sit in one task.
"""

from __future__ import annotations

from itertools import takewhile

from pyspark.sql import Column, DataFrame, Window, functions as F

from ridelens.functions.keys import DEVICE_KEY, USER_KEY, entity_keys, entity_order
from ridelens.functions.timeutil import seconds_double, time_chunk, times_in_order
from ridelens.operators.sessions import CHUNK, merge_slices, number_slices, slice_seconds, slice_totals
from ridelens.schema import SESSION_GAP_MINUTES

SESSION_KEY = [USER_KEY, DEVICE_KEY, "sess_count"]


def order_struct(df: DataFrame, ts: str = "created_at", tiebreak: list[str] | None = None) -> Column:
    """The entity order of ``df`` as one comparable struct."""
    return F.struct(*[F.col(c) for c in entity_order(df, ts, tiebreak)])


def session_summary(
    events: DataFrame,
    first_row_cols: tuple[str, ...] = (),
    tiebreak: list[str] | None = None,
    gap_minutes: int = SESSION_GAP_MINUTES,
) -> DataFrame:
    """One row per session of the events: start, end, row count and booked flag.

    Rows are reduced to one per entity and time slice before they are shuffled,
    and sessions are put together from these.  ``first_row_cols`` are taken from
    the session's first row in entity order (for example the zone or app version
    a session is attributed to).
    """
    keys = [USER_KEY, DEVICE_KEY]
    rows = entity_keys(events).withColumn(CHUNK, time_chunk(F.col("created_at"), slice_seconds(gap_minutes)))
    if first_row_cols:
        slices = slices_with_first_row(rows, keys, first_row_cols, entity_order(events, tiebreak=tiebreak))
    else:
        slices = slice_totals(rows, keys, "created_at")
    return sessions_of_slices(slices, gap_minutes, first_row_cols)


def slices_with_first_row(rows: DataFrame, keys: list[str], columns: tuple[str, ...], order: list[str]) -> DataFrame:
    """The `slice_totals` of ``rows`` with ``columns`` of each slice's first row in ``order`` as ``first_row``.

    Spark aggregates numbers in a hash table but has to sort all rows of a task
    to find the least text.  So rows are first grouped by the texts that may
    decide, which seldom change within a slice, and only their times compared.
    """
    order = list(dict.fromkeys([*order, *columns]))
    # Rows that agree up to the last of the columns give the same first row.
    order = order[: max(order.index(c) for c in columns) + 1]
    times = list(takewhile(lambda c: c in ("created_at", "received_at") and c not in columns, order))
    others = order[len(times) :]
    first = [F.min(times_in_order(*map(F.col, times))).alias("_at")] if times else []
    parts = slice_totals(rows, [*keys, *others], "created_at", *first)
    place = F.struct(*["_at" for _ in first], *others)
    return merge_slices(parts, keys, F.min_by(F.struct(*columns), place).alias("first_row"))


def sessions_of_slices(
    slices: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES, first_row_cols: tuple[str, ...] = ()
) -> DataFrame:
    """Put sessions together from the `slice_totals` of entities, which may hold a ``first_row`` with ``first_row_cols``."""
    keys = [USER_KEY, DEVICE_KEY]
    sessions = number_slices(slices, keys, gap_minutes).groupBy(*keys, F.col("c_session").cast("bigint").alias("sess_count")).agg(
        F.min("c_start").alias("session_start"),
        F.max("c_end").alias("session_end"),
        F.sum("c_rows").alias("event_count"),
        F.when(F.max("c_book") == 1, "Y").otherwise("N").alias("booked"),
        *[F.min_by("first_row", CHUNK).alias("first_row") for _ in first_row_cols[:1]],
    )
    found = [*SESSION_KEY, "session_start", "session_end", "event_count", "booked"]
    return sessions.select(*found, *[F.col("first_row")[c].alias(c) for c in first_row_cols])


def sessions_per_entity(summary: DataFrame) -> DataFrame:
    """Per entity: sessions, booked sessions, events, first and last time."""
    return summary.groupBy(USER_KEY, DEVICE_KEY).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.when(F.col("booked") == "Y", 1).otherwise(0)).cast("bigint").alias("booked_sessions"),
        F.sum("event_count").cast("bigint").alias("events"),
        F.min("session_start").alias("first_at"),
        F.max("session_end").alias("last_at"),
    )


def session_length_histogram(summary: DataFrame, group_cols: tuple[str, ...] = ()) -> DataFrame:
    """Sessions by number of events, with booked share and lower-median duration.

    ``group_cols`` split the histogram further (for example by the city a
    session is attributed to); NULL group values form their own group.
    """
    from ridelens.operators.quantiles import exact_quantiles

    keys = [*group_cols, "event_count"]
    s = summary.withColumn(
        "_minutes", (F.col("session_end") - F.col("session_start")).cast("decimal(20,6)").cast("double") / 60.0
    )
    out = s.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.when(F.col("booked") == "Y", 1).otherwise(0)).cast("bigint").alias("booked_sessions"),
    )
    medians = exact_quantiles(s, keys, "_minutes", {"median_minutes": 0.5}).drop("n")
    medians = medians.select(*[F.col(k).alias(f"_m_{k}") for k in keys], "median_minutes")
    on = [out[k].eqNullSafe(medians[f"_m_{k}"]) for k in keys]
    out = out.join(medians, on, "left")
    return out.select(
        *keys,
        "sessions",
        "booked_sessions",
        (F.col("booked_sessions") / F.col("sessions")).alias("booked_share"),
        F.col("median_minutes").cast("double"),
    )


def booking_rate(summary: DataFrame, group_cols: list[str]) -> DataFrame:
    """Sessions, booked sessions and their ratio per group."""
    out = summary.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.when(F.col("booked") == "Y", 1).otherwise(0)).cast("bigint").alias("booked_sessions"),
    )
    return out.withColumn("booking_rate", F.col("booked_sessions") / F.col("sessions"))


def booking_recovery(sessions: DataFrame) -> DataFrame:
    """Per session of a known user without a booking, the same user's next booked session on any device.

    Booked sessions are looked for in the hour in which the session ends, then in
    the user's later hours, of which only the first booking each is compared.  So
    no task holds all sessions of one user.  ``sessions`` is read several times
    and should be a stored table.
    """
    booked = F.col("booked") == "Y"
    rows = sessions.filter(F.col(USER_KEY).isNotNull()).withColumn(
        "at", F.when(booked, F.col("session_start")).otherwise(F.col("session_end"))
    )
    rows = rows.withColumn("hour", time_chunk(F.col("at"), 3600)).withColumn("start", F.when(booked, F.col("at")))
    # Latest first; at equal times 'N' comes before 'Y', so only strictly later bookings count.
    same_hour = Window.partitionBy(USER_KEY, "hour").orderBy(F.desc("at"), "booked").rowsBetween(Window.unboundedPreceding, 0)
    later_hours = Window.partitionBy(USER_KEY).orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(USER_KEY, "hour").agg(F.min("start").alias("first"))
    hours = hours.select(USER_KEY, "hour", F.min("first").over(later_hours).alias("beyond"))
    found = rows.withColumn("within", F.min("start").over(same_hour)).filter(~booked).join(hours, [USER_KEY, "hour"])
    found = found.withColumn("next_booked_start", F.coalesce("within", "beyond"))
    return found.select(
        USER_KEY,
        DEVICE_KEY,
        "sess_count",
        "session_end",
        F.col("next_booked_start").isNotNull().alias("recovered"),
        "next_booked_start",
        seconds_double(F.col("next_booked_start"), F.col("session_end")).alias("seconds_to_booking"),
    )
