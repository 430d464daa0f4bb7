"""Session jobs over the stored event table.

Every function takes a Spark session and the folder holding the tables and
returns a lazy DataFrame.  The DataFrame-level logic lives in
``ridelens.operators``; these functions only pick the inputs and the output
columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ridelens.functions.keys import DEVICE_KEY, USER_KEY
from ridelens.functions.timeutil import interval_seconds
from ridelens.operators import journeys, summaries
from ridelens.operators.quantiles import exact_quantiles, relative_quantiles
from ridelens.operators.sessions import sessionize
from ridelens.runtime import new_run_dir
from ridelens.schema import EVENT_COLUMNS, RIDE_DONE_OK, RIDE_STARTED_OK, APP_OPENED
from ridelens.sinks import tables
from ridelens.sources.parquet import load_events

BOOKING_SESSION_COLUMNS = EVENT_COLUMNS + [
    "minute_diff_between_events",
    "running_ride_count",
    "sess_count",
    "succesful_booking",
]
BOOKING_TIMELINE_COLUMNS = [
    "anonymous_id",
    "business_zoned",
    "context_app_version",
    "context_device_id",
    "context_os_name",
    "created_at",
    "running_ride_count",
    "sess_count",
    "succesful_booking",
    "preceeding_event",
    "event_name",
    "event_interval",
]
SESSION_SUMMARY_COLUMNS = [USER_KEY, DEVICE_KEY, "sess_count", "session_start", "session_end", "event_count", "booked"]


def report_order(df: DataFrame) -> DataFrame:
    """Sort rows by lower-case install id (NULLs last), then event time."""
    return df.orderBy(F.lower(F.col("anonymous_id")).asc_nulls_last(), F.col("created_at").asc())


def booking_sessions_of(events: DataFrame, tiebreak: list[str] | None = None, ordered: bool = True,
                        extra: tuple[str, ...] = (), only: DataFrame | None = None) -> DataFrame:
    """Each event with its gap, ride count, session number and booking flag; of the entities ``only``, if given."""
    out = sessionize(events, tiebreak=tiebreak, only=only).select(*extra, *BOOKING_SESSION_COLUMNS)
    return report_order(out) if ordered else out


def booking_timeline_of(events: DataFrame, tiebreak: list[str] | None = None, ordered: bool = True,
                        extra: tuple[str, ...] = ()) -> DataFrame:
    """Each event with booking flag, ride count and the time since its milestone anchor."""
    out = sessionize(events, tiebreak=tiebreak, timeline=True).select(*extra, *BOOKING_TIMELINE_COLUMNS)
    return report_order(out) if ordered else out


def session_summary_of(events: DataFrame, tiebreak: list[str] | None = None) -> DataFrame:
    """One row per session: keys, number, start, end, events and booked flag."""
    return summaries.session_summary(events, tiebreak=tiebreak).select(*SESSION_SUMMARY_COLUMNS)


def booking_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Split each entity's events into 15-minute gap sessions and flag booked sessions."""
    return booking_sessions_of(load_events(spark, folder))


def booking_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions plus time from app open to ride start and from ride start to ride end."""
    return booking_timeline_of(load_events(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per session with start, end, event count and booked flag."""
    return session_summary_of(load_events(spark, folder))


def booking_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """For every session without a booking, whether and when the user came back and booked."""
    sessions = session_summary_of(load_events(spark, folder))
    return summaries.booking_recovery(tables.write_version(sessions, new_run_dir(spark, "booking_recovery")))


def sessions_per_entity(spark: SparkSession, folder: str) -> DataFrame:
    """Per entity: sessions, booked sessions, events, first and last event time."""
    return summaries.sessions_per_entity(session_summary_of(load_events(spark, folder)))


def session_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions by number of events with booked share and lower-median duration."""
    return summaries.session_length_histogram(session_summary_of(load_events(spark, folder)))


def session_length_histogram_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Session length histogram per city of the session's first event.

    Lets analysts compare cities whose riders use the app differently: the
    number of sessions of each length, the share that booked a ride and the
    lower-median duration in minutes.
    """
    s = summaries.session_summary(load_events(spark, folder), ("business_zoned",))
    return summaries.session_length_histogram(s, ("business_zoned",))


def booking_rate_by_app_version(spark: SparkSession, folder: str) -> DataFrame:
    """Share of booked sessions per app version of the session's first event."""
    s = summaries.session_summary(load_events(spark, folder), ("context_app_version",))
    return summaries.booking_rate(s, ["context_app_version"])


def booking_rate_by_os(spark: SparkSession, folder: str) -> DataFrame:
    """Share of booked sessions per operating system of the session's first event.

    Compares platforms the way the app-version report compares releases, so a
    booking problem limited to one platform shows up on its own line.
    """
    s = summaries.session_summary(load_events(spark, folder), ("context_os_name",))
    return summaries.booking_rate(s, ["context_os_name"])


def booking_rate_by_zone_day(spark: SparkSession, folder: str) -> DataFrame:
    """Share of booked sessions per city (of the first event) and start date."""
    s = summaries.session_summary(load_events(spark, folder), ("business_zoned",))
    s = s.withColumn("session_date", F.to_date("session_start"))
    return summaries.booking_rate(s, ["business_zoned", "session_date"])


def gap_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and booked sessions for each inactivity threshold from 5 to 60 minutes."""
    return journeys.gap_threshold_sweep(load_events(spark, folder))


def event_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often each event directly follows another within a session."""
    return journeys.event_transitions(load_events(spark, folder))


def booking_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions reaching app open, scooter selected, ride started and ride done in order."""
    return journeys.booking_funnel(load_events(spark, folder))


def top_session_paths(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 most frequent event sequences of sessions."""
    return journeys.session_paths(load_events(spark, folder), top=20)


def rating_after_ride(spark: SparkSession, folder: str) -> DataFrame:
    """Per city: completed rides and how many are rated later in the same session."""
    return journeys.rating_after_ride(load_events(spark, folder))


def open_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """For every app open, whether the next marker is a successful ride start and how long after."""
    return journeys.open_conversion(load_events(spark, folder))


def daily_rides(spark: SparkSession, folder: str) -> DataFrame:
    """Successful ride starts per user and calendar day."""
    ev = load_events(spark, folder).filter(F.col("event_name") == RIDE_STARTED_OK)
    return ev.groupBy(F.lower("anonymous_id").alias(USER_KEY), F.to_date("created_at").alias("ride_date")).agg(
        F.count(F.lit(1)).alias("rides")
    )


def _timeline_values(events: DataFrame, name: str, anchor: str) -> DataFrame:
    t = sessionize(events, timeline=True)
    t = t.filter((F.col("event_name") == name) & (F.col("preceeding_event") == anchor))
    return t.withColumn("_seconds", interval_seconds(F.col("event_interval")))


def time_to_book_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Seconds from app open to successful ride start, summarised per city."""
    v = _timeline_values(load_events(spark, folder), RIDE_STARTED_OK, APP_OPENED)
    stats = v.groupBy("business_zoned").agg(
        F.count(F.lit(1)).alias("starts"),
        F.min("_seconds").alias("min_seconds"),
        F.max("_seconds").alias("max_seconds"),
        F.avg("_seconds").alias("mean_seconds"),
    )
    medians = exact_quantiles(v, ["business_zoned"], "_seconds", {"median_seconds": 0.5}).drop("n")
    return stats.join(medians, stats["business_zoned"].eqNullSafe(medians["business_zoned"]), "left").select(
        stats["business_zoned"], "starts", "min_seconds", "max_seconds", "mean_seconds", "median_seconds"
    )


def ride_duration_by_zone_day(spark: SparkSession, folder: str) -> DataFrame:
    """Ride durations from successful start to successful end per city and day."""
    v = _timeline_values(load_events(spark, folder), RIDE_DONE_OK, RIDE_STARTED_OK)
    return v.groupBy("business_zoned", F.to_date("created_at").alias("ride_date")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum("_seconds").alias("total_seconds"),
        F.avg("_seconds").alias("mean_seconds"),
        F.max("_seconds").alias("max_seconds"),
    )


def approx_time_to_book_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of app-open-to-start seconds per city, within 1%."""
    v = _timeline_values(load_events(spark, folder), RIDE_STARTED_OK, APP_OPENED)
    return relative_quantiles(v, ["business_zoned"], "_seconds", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, "starts")


def approx_session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of session length in seconds per city, within 1%."""
    s = summaries.session_summary(load_events(spark, folder), ("business_zoned",)).filter(F.col("event_count") >= 2)
    s = s.withColumn("_seconds", interval_seconds(F.col("session_end") - F.col("session_start")))
    return relative_quantiles(s, ["business_zoned"], "_seconds", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, "sessions")


def user_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and day: events, devices, sessions started, booked sessions started, ride starts."""
    ev = load_events(spark, folder)
    day_rows = ev.groupBy(F.lower("anonymous_id").alias(USER_KEY), F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct(F.lower("context_device_id")).alias("devices"),
        F.sum(F.when(F.col("event_name") == RIDE_STARTED_OK, 1).otherwise(0)).cast("bigint").alias("rides_started"),
    )
    s = session_summary_of(ev).groupBy(F.col(USER_KEY), F.to_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions_started"),
        F.sum(F.when(F.col("booked") == "Y", 1).otherwise(0)).cast("bigint").alias("booked_sessions_started"),
    )
    joined = day_rows.join(
        s, (day_rows[USER_KEY].eqNullSafe(s[USER_KEY])) & (day_rows["day"] == s["day"]), "left"
    )
    return joined.select(
        day_rows[USER_KEY],
        day_rows["day"],
        "events",
        "devices",
        F.coalesce("sessions_started", F.lit(0)).cast("bigint").alias("sessions_started"),
        F.coalesce("booked_sessions_started", F.lit(0)).cast("bigint").alias("booked_sessions_started"),
        "rides_started",
    )
