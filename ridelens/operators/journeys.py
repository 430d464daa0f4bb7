"""What users do inside sessions: transitions, funnels, paths, conversions.

These build on the labelled rows of :func:`sessionize`.  Where a step needs a
value from another row of the same session, it is expressed as a grouping by
session followed by a join of the *filtered* rows that need it, so the full
event table is never shuffled by session key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ridelens.functions.keys import DEVICE_KEY, ENC_DEVICE, ENC_USER, USER_KEY, encode_key, entity_keys, entity_order
from ridelens.functions.text import matches_any
from ridelens.functions.timeutil import seconds_double, time_chunk
from ridelens.operators.sessions import CHUNK, CHUNK_SECONDS, sessionize
from ridelens.operators.summaries import order_struct
from ridelens.schema import (
    APP_OPENED,
    BOOKING_SUBSTRINGS,
    RATING_SUBSTRING,
    RIDE_DONE_OK,
    RIDE_STARTED_OK,
    SCOOTER_SELECTED,
)

# Ordered steps of the booking funnel.
FUNNEL_STEPS = (APP_OPENED, SCOOTER_SELECTED, RIDE_STARTED_OK, RIDE_DONE_OK)
# Rows of a session that are reduced together.
SESSION_BLOCK = 10_000
# Inactivity thresholds, in minutes, compared by the threshold sweep.
SWEEP_THRESHOLDS = (5, 10, 15, 20, 30, 45, 60)

_SESSION_ENC = [ENC_USER, ENC_DEVICE, "sess_count"]


def _with_session_enc(labelled: DataFrame) -> DataFrame:
    return labelled.withColumns({ENC_USER: encode_key(F.col(USER_KEY)), ENC_DEVICE: encode_key(F.col(DEVICE_KEY))})


def event_transitions(events: DataFrame, tiebreak: list[str] | None = None) -> DataFrame:
    """Counts of each event directly followed by another within a session."""
    labelled = sessionize(events, previous=True, tiebreak=tiebreak)
    pairs = labelled.filter(F.col("has_previous")).groupBy(
        F.col("prev_event_name").alias("from_event"), F.col("event_name").alias("to_event")
    ).agg(F.count(F.lit(1)).alias("transitions"))
    # One row per distinct name pair; the share divides within a from_event.
    total = F.sum("transitions").over(Window.partitionBy("from_event"))
    return pairs.withColumn("share", F.col("transitions") / total)


def booking_funnel(events: DataFrame, steps: tuple[str, ...] = FUNNEL_STEPS, tiebreak: list[str] | None = None) -> DataFrame:
    """Sessions reaching each step of an ordered funnel.

    A session reaches step k when it has a step-k row strictly after the row
    by which it reached step k-1; the earliest such row is taken, which is
    the best any choice can do.  Sessions are cut into blocks of rows.  Each
    block is reduced to the step it leads to from every step that a session may
    have reached before, and a session's blocks are then followed in order, so
    no task needs all rows of one session.
    """
    labelled = _with_session_enc(sessionize(events, positions=True, tiebreak=tiebreak))
    step_no = F.coalesce(*[F.when(F.col("event_name") == n, F.lit(i)) for i, n in enumerate(steps, start=1)])
    rows = labelled.select(*_SESSION_ENC, "pos_in_session", step_no.alias("step")).filter("step IS NOT NULL")
    block = F.floor(F.col("pos_in_session") / F.lit(SESSION_BLOCK)).alias("block")
    blocks = rows.groupBy(*_SESSION_ENC, block).agg(
        F.array_sort(F.collect_list(F.struct("pos_in_session", "step"))).alias("rows")
    )

    def advance(reached: Column, row: Column) -> Column:
        return F.when(row["step"] == reached + 1, row["step"]).otherwise(reached)

    leads_to = F.array(*[F.aggregate("rows", F.lit(before), advance) for before in range(len(steps) + 1)])
    sessions = blocks.select(*_SESSION_ENC, "block", leads_to.alias("leads_to")).groupBy(*_SESSION_ENC).agg(
        F.array_sort(F.collect_list(F.struct("block", "leads_to"))).alias("blocks")
    )
    reached = F.aggregate("blocks", F.lit(0), lambda before, block: F.get(block["leads_to"], before))
    counts = sessions.select(reached.alias("reached")).agg(
        *[F.count_if(F.col("reached") >= i).alias(f"n{i}") for i in range(1, len(steps) + 1)]
    )
    result = [
        F.struct(
            F.lit(i).alias("step"),
            F.lit(name).alias("event_name"),
            F.col(f"n{i}").alias("sessions"),
            F.when(F.col("n1") > 0, F.col(f"n{i}") / F.col("n1")).alias("share"),
        )
        for i, name in enumerate(steps, start=1)
    ]
    return counts.select(F.inline(F.array(*result)))


def session_paths(events: DataFrame, top: int = 20, tiebreak: list[str] | None = None) -> DataFrame:
    """The ``top`` most frequent event sequences of sessions.

    Each session is fingerprinted by order-aware sums of 64-bit hashes of
    (position, name) pairs plus its length, all distributive aggregates, and
    sessions are counted per fingerprint.  Only for fingerprints that reach the
    cut, ties included, are the events of one session fetched to name the path.
    """
    from ridelens.runtime import ensure_checkpoint_dir

    ensure_checkpoint_dir(events.sparkSession)
    labelled = _with_session_enc(sessionize(events, positions=True, tiebreak=tiebreak))
    labelled = labelled.select(*_SESSION_ENC, "pos_in_session", "event_name")
    elem = encode_key(F.col("event_name"))
    h1 = F.xxhash64(F.col("pos_in_session"), elem).cast("decimal(20,0)")
    h2 = F.xxhash64(F.lit("second"), elem, F.col("pos_in_session")).cast("decimal(20,0)")
    prints = (
        labelled.groupBy(*_SESSION_ENC)
        .agg(F.count(F.lit(1)).alias("_len"), F.sum(h1).alias("_h1"), F.sum(h2).alias("_h2"))
        .groupBy("_len", "_h1", "_h2")
        .agg(F.count(F.lit(1)).alias("sessions"), F.min(F.struct(*_SESSION_ENC)).alias("_rep"))
        .checkpoint()
    )
    cut = prints.orderBy(F.desc("sessions")).limit(top).agg(F.min("sessions")).first()[0]
    if cut is None:
        return events.sparkSession.createDataFrame([], "rank int, path array<string>, sessions bigint")
    chosen = prints.filter(F.col("sessions") >= cut).select("_rep.*", "sessions")
    steps = F.array_sort(F.collect_list(F.struct("pos_in_session", "event_name")))
    paths = labelled.join(chosen, _SESSION_ENC).groupBy(*_SESSION_ENC, "sessions").agg(steps.alias("_steps"))
    order = [F.col("sessions").desc(), F.col("path").asc()]
    ranked = paths.select("sessions", F.transform("_steps", lambda e: e["event_name"]).alias("path"))
    w = Window.partitionBy(F.lit(1)).orderBy(*order)
    return ranked.orderBy(*order).limit(top).select(F.row_number().over(w).cast("int").alias("rank"), "path", "sessions")


def gap_threshold_sweep(
    events: DataFrame, thresholds: tuple[int, ...] = SWEEP_THRESHOLDS, tiebreak: list[str] | None = None
) -> DataFrame:
    """Sessions and booked sessions for several inactivity thresholds in one pass.

    The entity's rows are cut after each booking row into segments (previous
    booking row, this booking row].  Under threshold T a booking row opens a
    new booked session exactly when its segment is the entity's first or holds
    a gap of T or more.  So per segment only the largest gap and a count of
    gaps >= T are needed, and every threshold is answered by one aggregation.
    """
    is_book = matches_any(F.col("event_name"), BOOKING_SUBSTRINGS)
    labelled = sessionize(events, tiebreak=tiebreak, running_counts={"_bk_run": is_book})
    labelled = _with_session_enc(labelled).withColumns(
        {"_is_book": is_book.cast("int"), "_gap": F.col("minute_diff_between_events")}
    )
    labelled = labelled.withColumn("_seg", F.col("_bk_run") - F.col("_is_book"))
    segs = labelled.groupBy(ENC_USER, ENC_DEVICE, "_seg").agg(
        F.max("_is_book").alias("_has_book"),
        F.max("_gap").alias("_max_gap"),
        *[F.sum(F.when(F.col("_gap") >= t, 1).otherwise(0)).alias(f"_n{t}") for t in thresholds],
    )
    totals = segs.agg(
        F.sum(F.when(F.col("_seg") == 0, 1).otherwise(0)).alias("_entities"),
        *[F.sum(f"_n{t}").alias(f"_gaps{t}") for t in thresholds],
        *[
            F.sum(
                F.when((F.col("_has_book") == 1) & ((F.col("_seg") == 0) | (F.col("_max_gap") >= t)), 1).otherwise(0)
            ).alias(f"_booked{t}")
            for t in thresholds
        ],
    )
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(t).alias("gap_minutes"),
                    (F.coalesce(F.col("_entities"), F.lit(0)) + F.coalesce(F.col(f"_gaps{t}"), F.lit(0))).alias("sessions"),
                    F.coalesce(F.col(f"_booked{t}"), F.lit(0)).alias("booked_sessions"),
                )
                for t in thresholds
            ]
        )
    )
    out = totals.select(stacked.alias("r")).select("r.*")
    return out.select(
        F.col("gap_minutes").cast("int"), F.col("sessions").cast("bigint"), F.col("booked_sessions").cast("bigint")
    )


def rating_after_ride(events: DataFrame, tiebreak: list[str] | None = None) -> DataFrame:
    """Per zone: completed rides, and those followed by a rating screen in the same session.

    Rides are compared with the last rating in their block of the session's
    rows.  If a later block has a rating, all rides of the block are rated.
    """
    labelled = _with_session_enc(sessionize(events, positions=True, tiebreak=tiebreak))
    is_rating, is_done = F.col("event_name").contains(RATING_SUBSTRING), F.col("event_name") == RIDE_DONE_OK
    block = [*_SESSION_ENC, "block"]
    ride = F.struct(F.col("pos_in_session").alias("at"), "business_zoned")
    blocks = (
        labelled.filter(is_rating | is_done)
        .withColumn("block", F.floor(F.col("pos_in_session") / F.lit(SESSION_BLOCK)))
        .groupBy(*block)
        .agg(F.max(F.when(is_rating, F.col("pos_in_session"))).alias("last"), F.collect_list(F.when(is_done, ride)).alias("rides"))
    )
    zones = blocks.select(*block, "last", F.inline_outer("rides")).groupBy(*block, "last", "business_zoned").agg(
        F.count("at").alias("done"), F.count_if(F.col("at") < F.col("last")).alias("rated")
    )
    later_blocks = Window.partitionBy(*_SESSION_ENC).orderBy(F.desc("block")).rangeBetween(Window.unboundedPreceding, -1)
    rated = F.when(F.max("last").over(later_blocks).isNotNull(), F.col("done")).otherwise(F.col("rated"))
    out = zones.withColumn("rated", rated).filter("done > 0").groupBy("business_zoned").agg(
        F.sum("done").alias("rides_done"), F.sum("rated").alias("rated")
    )
    return out.withColumn("rated_share", F.col("rated") / F.col("rides_done"))


def next_in_entity(
    rows: DataFrame, value: Column, out: str, ts: str = "created_at", tiebreak: list[str] | None = None,
    chunk_seconds: int = CHUNK_SECONDS,
) -> DataFrame:
    """Add ``out``: ``value`` of the entity's next row in entity order (NULL on the last).

    Computed per (entity, time slice) chunk with ``lead``; the last row of a chunk takes the first
    value of the entity's next chunk from a small per-chunk table, so a very
    active entity is spread over many tasks.
    """
    order = entity_order(rows, ts, tiebreak)
    x = entity_keys(rows).withColumns(
        {
            ENC_USER: encode_key(F.col(USER_KEY)),
            ENC_DEVICE: encode_key(F.col(DEVICE_KEY)),
            CHUNK: time_chunk(F.col(ts), chunk_seconds),
        }
    )
    part = [ENC_USER, ENC_DEVICE, CHUNK]
    w = Window.partitionBy(*part).orderBy(*order)
    x = x.withColumns({"_v": value, "_last_in_chunk": F.lead(F.lit(1)).over(w).isNull()})
    x = x.withColumn("_next_local", F.lead("_v").over(w))
    chunks = x.groupBy(*part).agg(F.min_by("_v", F.struct(*[F.col(c) for c in order])).alias("_c_first"))
    chunks = chunks.withColumn(
        "_c_next_first", F.lead("_c_first").over(Window.partitionBy(ENC_USER, ENC_DEVICE).orderBy(CHUNK))
    ).select(*part, "_c_next_first")
    x = x.join(chunks, part, "inner")
    x = x.withColumn(out, F.when(F.col("_last_in_chunk"), F.col("_c_next_first")).otherwise(F.col("_next_local")))
    return x.drop("_v", "_last_in_chunk", "_next_local", "_c_next_first", CHUNK, ENC_USER, ENC_DEVICE)


def open_conversion(events: DataFrame, tiebreak: list[str] | None = None) -> DataFrame:
    """Per app open: is the entity's next open-or-start marker a successful start, and when."""
    markers = events.filter(F.col("event_name").isin(APP_OPENED, RIDE_STARTED_OK))
    nxt = next_in_entity(
        markers, F.struct(F.col("event_name").alias("n"), F.col("created_at").alias("t")), "_next", tiebreak=tiebreak
    )
    opens = nxt.filter(F.col("event_name") == APP_OPENED)
    converted = F.coalesce(F.col("_next.n") == RIDE_STARTED_OK, F.lit(False))
    started = F.when(converted, F.col("_next.t"))
    return opens.select(
        F.col(USER_KEY),
        F.col(DEVICE_KEY),
        F.col("created_at").alias("opened_at"),
        converted.alias("converted"),
        started.alias("started_at"),
        seconds_double(started, F.col("created_at")).alias("seconds_to_start"),
    )


__all__ = [
    "FUNNEL_STEPS",
    "SWEEP_THRESHOLDS",
    "booking_funnel",
    "event_transitions",
    "gap_threshold_sweep",
    "next_in_entity",
    "open_conversion",
    "rating_after_ride",
    "session_paths",
]
