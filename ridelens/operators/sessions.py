"""Gap sessions of app events, with booking flags, ride counts and milestones.

An entity (lower-cased install id and device id) has its rows in a total
order: ``created_at``, then a tiebreak.  Per row we compute

* ``minute_diff_between_events``: whole minutes since the previous row, 0 first;
* ``sess_count``: zero-based session number, rising at each gap of 15 minutes or more;
* ``running_ride_count``: rows so far whose name contains ``Ride Done``;
* ``succesful_booking``: ``Y`` on every row of a session with a booking event;
* optionally ``preceeding_event`` / ``event_interval``: the milestone anchor of a
  successful ride start or end and the time since it.

Scale design.  A single entity may hold a large share of all rows (test
accounts, NULL ids), and a window partitioned by entity alone would put it in
one task.  The rows are therefore windowed per *slice*: entity plus a few
minutes of ``created_at``, less than the gap that ends a session.  So every
slice lies within one session, and sessions follow from the slices' first and
last times alone.  One small row per slice carries session numbers, booking
flags, counters and markers along each entity, and is joined back to the rows
on the slice key, which is how the rows are already partitioned.  Every step is
a built-in window, aggregate or equi-join; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ridelens.functions.keys import DEVICE_KEY, ENC_DEVICE, ENC_USER, USER_KEY, encode_key, entity_order
from ridelens.functions.text import matches_any
from ridelens.functions.timeutil import gap_minute, time_chunk
from ridelens.schema import (
    APP_OPENED,
    BOOKING_SUBSTRINGS,
    RIDE_DONE_OK,
    RIDE_DONE_SUBSTRING,
    RIDE_STARTED_OK,
    SESSION_GAP_MINUTES,
)

CHUNK = "_chunk"
_EK = [ENC_USER, ENC_DEVICE]

# Anchor sets of the milestone timeline: a successful start measures from the
# latest app open or start; a successful end from the latest start or end.
START_ANCHORS = (APP_OPENED, RIDE_STARTED_OK)
DONE_ANCHORS = (RIDE_STARTED_OK, RIDE_DONE_OK)


# Length of the time slices that an entity's rows are dealt by: short enough for a task to hold the busiest entity's.
CHUNK_SECONDS = 600


def slice_seconds(gap_minutes: int, longest: int = CHUNK_SECONDS) -> int:
    """Length of time slices that no session gap fits into (59.5 seconds round up to a minute)."""
    return min(longest, 60 * gap_minutes - 1)


def slice_totals(rows: DataFrame, keys: list[str], ts: str, *aggs: Column) -> DataFrame:
    """One row per entity and time slice: ``c_start``, ``c_end``, ``c_rows``, ``c_book`` (1 if a row is a booking) and ``aggs``.

    ``rows`` has the entity's ``keys`` and the slice in `CHUNK`.
    """
    return rows.groupBy(*keys, CHUNK).agg(
        F.min(ts).alias("c_start"),
        F.max(ts).alias("c_end"),
        F.count(F.lit(1)).alias("c_rows"),
        F.max(matches_any(F.col("event_name"), BOOKING_SUBSTRINGS).cast("int")).alias("c_book"),
        *aggs,
    )


def merge_slices(parts: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
    """`slice_totals` put together from ``parts`` of them.

    Parts are dealt by entity, as `number_slices` needs the slices, and so are shuffled once.
    """
    return parts.repartition(*keys).groupBy(*keys, CHUNK).agg(
        F.min("c_start").alias("c_start"),
        F.max("c_end").alias("c_end"),
        F.sum("c_rows").alias("c_rows"),
        F.max("c_book").alias("c_book"),
        *aggs,
    )


def number_slices(slices: DataFrame, keys: list[str], gap_minutes: int) -> DataFrame:
    """Add the number of the session that each slice belongs to, ``c_session``.

    Also adds ``c_gap`` (minutes since the slice before) and ``c_first`` (there
    is none before).
    """
    entity = Window.partitionBy(*keys).orderBy(CHUNK)
    slices = slices.withColumn("_end_before", F.lag("c_end").over(entity))
    first = F.col("_end_before").isNull()
    gap = F.when(first, F.lit(0)).otherwise(gap_minute(F.col("c_start"), F.col("_end_before")))
    slices = slices.withColumns({"c_first": first, "c_gap": gap}).drop("_end_before")
    starts = F.when(F.col("c_gap") >= gap_minutes, 1).otherwise(0)
    return slices.withColumn("c_session", F.sum(starts).over(entity.rowsBetween(Window.unboundedPreceding, 0)))


def sessionize(
    events: DataFrame,
    *,
    gap_minutes: int = SESSION_GAP_MINUTES,
    ts: str = "created_at",
    tiebreak: list[str] | None = None,
    chunk_seconds: int = CHUNK_SECONDS,
    timeline: bool = False,
    positions: bool = False,
    previous: bool = False,
    running_counts: dict[str, Column] | None = None,
    only: DataFrame | None = None,
) -> DataFrame:
    """Label every event row with its gap, session, ride count and booking flag.

    Returns the input columns plus ``anonymous_key``, ``device_key``,
    ``minute_diff_between_events``, ``running_ride_count``, ``sess_count`` and
    ``succesful_booking``; with ``timeline=True`` also ``preceeding_event`` and
    ``event_interval``.  ``chunk_seconds`` is the longest time slice that one
    task may have to hold of an entity; slices are always shorter than the gap.
    ``positions`` adds ``pos_in_session`` (zero-based row index within the
    session) and ``previous`` adds ``prev_event_name`` (name of the previous row
    of the same session, NULL on a session's first row) with ``has_previous``.
    ``running_counts`` maps output names to boolean columns; each output counts
    the entity's rows so far (this one included) where the column is true.
    ``only`` holds the encoded keys of the entities whose rows are returned;
    those of others are left out by their slices, without another shuffle.
    """
    order = entity_order(events, ts, tiebreak)
    name = F.col("event_name")
    counted = {"running_ride_count": name.contains(RIDE_DONE_SUBSTRING), **(running_counts or {})}
    flags = [F.coalesce(flag.cast("int"), F.lit(0)) for flag in counted.values()]
    anchor = F.struct(name.alias("event_name"), F.col(ts).alias("ts"))
    in_order = F.struct(*order)

    part = [*_EK, CHUNK]
    places = {
        ENC_USER: encode_key(F.lower(F.col("anonymous_id"))),
        ENC_DEVICE: encode_key(F.lower(F.col("context_device_id"))),
        CHUNK: time_chunk(F.col(ts), slice_seconds(gap_minutes, chunk_seconds)),
    }
    keyed = events.withColumns(places)
    # The keys follow from the row, so rows that are read once from their shuffle get them after it.
    if previous or timeline:
        rows = keyed.repartition(*part)
    else:
        rows = events.repartition(*places.values()).withColumns(places)

    # What each slice passes on to the entity's later slices.
    aggs = [F.sum(flag).alias(f"c_count{i}") for i, flag in enumerate(flags)]
    if previous:
        aggs.append(F.max_by(name, in_order).alias("c_last_name"))
    if timeline:
        aggs += [
            F.max_by(anchor, F.when(name.isin(*START_ANCHORS), in_order)).alias("c_last_a"),
            F.max_by(anchor, F.when(name.isin(*DONE_ANCHORS), in_order)).alias("c_last_b"),
            F.min_by(anchor, in_order).alias("c_first_row"),
        ]
    # Slices that need the rows' full order read the rows' own shuffle, which Spark then runs once.  The others
    # need few columns and are reduced before they are shuffled.
    slices = number_slices(slice_totals(rows if previous or timeline else keyed, _EK, ts, *aggs), _EK, gap_minutes)
    entity = Window.partitionBy(*_EK).orderBy(CHUNK)
    so_far, earlier = (entity.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    carried = {f"c_before{i}": F.sum(f"c_count{i}").over(so_far) - F.col(f"c_count{i}") for i in range(len(flags))}
    carried["c_rows_before"] = F.sum("c_rows").over(so_far) - F.col("c_rows")
    if previous:
        carried["c_name_before"] = F.lag("c_last_name").over(entity)
    if timeline:
        carried["c_a_before"] = F.last("c_last_a", ignorenulls=True).over(earlier)
        carried["c_b_before"] = F.last("c_last_b", ignorenulls=True).over(earlier)
        carried["c_entity_first"] = F.first("c_first_row").over(so_far)
    session = Window.partitionBy(*_EK, "c_session")
    slices = slices.withColumns(carried).select(
        *part,
        "c_gap",
        "c_first",
        "c_session",
        *carried,
        F.max("c_book").over(session).alias("c_booked"),
        F.min("c_rows_before").over(session).alias("c_session_start"),
    )
    if only is not None:
        slices = slices.join(only, _EK, "left_semi")

    w = Window.partitionBy(*part).orderBy(*order)
    until, before = (w.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    local = {"_rn": F.row_number().over(w), "_prev_ts": F.lag(ts).over(w)}
    local |= {f"_count{i}": F.sum(flag).over(until) for i, flag in enumerate(flags)}
    if timeline:
        local["_a"] = F.last(F.when(name.isin(*START_ANCHORS), anchor), ignorenulls=True).over(before)
        local["_b"] = F.last(F.when(name.isin(*DONE_ANCHORS), anchor), ignorenulls=True).over(before)
    if previous:
        local["_prev_name"] = F.lag("event_name").over(w)
    joined = rows.withColumns(local).join(slices, part)

    first_in_slice = F.col("_rn") == 1
    gap = F.when(~first_in_slice, gap_minute(F.col(ts), F.col("_prev_ts")))
    totals = {out: (F.col(f"c_before{i}") + F.col(f"_count{i}")).cast("bigint") for i, out in enumerate(counted)}
    out = {
        USER_KEY: F.lower(F.col("anonymous_id")),
        DEVICE_KEY: F.lower(F.col("context_device_id")),
        "minute_diff_between_events": F.coalesce(gap, "c_gap").cast("int"),
        "running_ride_count": totals.pop("running_ride_count"),
        "sess_count": F.col("c_session").cast("bigint"),
        "succesful_booking": F.when(F.col("c_booked") == 1, F.lit("Y")).otherwise(F.lit("N")),
        **totals,
    }
    if positions:
        out["pos_in_session"] = (F.col("c_rows_before") + F.col("_rn") - 1 - F.col("c_session_start")).cast("bigint")
    if previous:
        continues = ~(first_in_slice & (F.col("c_first") | (F.col("c_gap") >= gap_minutes)))
        out["has_previous"] = continues
        out["prev_event_name"] = F.when(
            continues, F.when(first_in_slice, F.col("c_name_before")).otherwise(F.col("_prev_name"))
        )
    if timeline:
        measured_from = F.when(
            ~(F.col("c_first") & first_in_slice),
            F.when(name == RIDE_STARTED_OK, F.coalesce("_a", "c_a_before", "c_entity_first")).when(
                name == RIDE_DONE_OK, F.coalesce("_b", "c_b_before", "c_entity_first")
            ),
        )
        out["preceeding_event"] = measured_from["event_name"]
        out["event_interval"] = F.col(ts) - measured_from["ts"]
    return joined.select(*events.columns, *[column.alias(c) for c, column in out.items()])
