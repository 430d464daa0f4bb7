"""Table maintenance: fixes, clustered layout, incremental session refresh, daily report.

Each job writes a new table version into a fresh run folder and returns it
read back, so a rerun never sees its own output as input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from ridelens.functions.hashing import with_row_hash
from ridelens.functions.keys import DEVICE_KEY, ENC_DEVICE, ENC_USER, USER_KEY, encode_key, encoded_keys, entity_keys
from ridelens.operators import fixes as fx
from ridelens.operators import summaries
from ridelens.operators.clustered_sessions import sessionize_clustered
from ridelens.operators.key_filter import mark_matches
from ridelens.plans import load_jobs, session_jobs
from ridelens.runtime import new_run_dir
from ridelens.schema import EVENT_COLUMNS, EVENT_SCHEMA, RIDE_STARTED_FAILED, RIDE_STARTED_OK
from ridelens.sinks import session_slices, tables, versions
from ridelens.sources.parquet import load_events, read_table


def update_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events with update requests applied, as a new table version."""
    out = fx.apply_fixes(load_events(spark, folder), read_table(spark, folder, "event_fixes"), ("update",))
    return tables.write_version(out, new_run_dir(spark, "update_rows"))


def delete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events without the rows named by delete requests, as a new table version."""
    out = fx.apply_fixes(load_events(spark, folder), read_table(spark, folder, "event_fixes"), ("delete",))
    return tables.write_version(out, new_run_dir(spark, "delete_rows"))


def fix_version(events: DataFrame, fixes: DataFrame, version: str) -> DataFrame:
    """Write a version of a stored event table with all requests merged, the latest per event deciding; returns its rows.

    Only files with a row that a request changes or deletes are written anew;
    all others are shared with the table that ``events`` reads.  The counts of
    rows updated and deleted and of requests without a row lie beside them.
    """
    spark = events.sparkSession
    found = tables.write_version(fx.fixed_rows(events, fixes), f"{version}/matches")
    fx.fix_counts(found).write.parquet(f"{version}/counts")
    touched = [versions.file_path(row.file) for row in found.filter("file IS NOT NULL").select("file").distinct().collect()]
    rows = versions.read_files(spark, touched, events.schema)
    versions.replace_files(events, touched, fx.apply_fixes(rows, fixes), version)
    return versions.read_version(spark, version, EVENT_SCHEMA)


def apply_event_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Stored events with all requests merged, as a new version of the table."""
    events, fixes = load_events(spark, folder), read_table(spark, folder, "event_fixes")
    return fix_version(events, fixes, new_run_dir(spark, "apply_event_fixes"))


def write_clustered_table(events: DataFrame, path: str, table: str, buckets: int) -> DataFrame:
    """Write events partitioned by event date, bucketed and sorted by entity, with col_hash.

    Rows are dealt to tasks by event date and bucket; the rebalance hint lets
    Spark split what outgrows a task, such as a very active entity's day, over
    several files.  A Parquet Bloom filter on ``col_hash``, as large as the
    file's rows need, serves point lookups by hash.
    """
    bucket = F.pmod(F.hash(F.lower("anonymous_id"), F.lower("context_device_id")), F.lit(buckets))
    x = events.select(*EVENT_COLUMNS, F.to_date("created_at").alias("event_date"), bucket.alias("_bucket"))
    x = x.hint("rebalance", "event_date", "_bucket")
    # Hash and keys follow from the row, so they are added once it has been shuffled.
    x = entity_keys(with_row_hash(x)).select(*EVENT_COLUMNS, "col_hash", USER_KEY, DEVICE_KEY, "event_date")
    (
        x.write.mode("errorifexists")
        .option("path", path)
        .option("parquet.bloom.filter.enabled#col_hash", "true")
        .option("parquet.bloom.filter.adaptive.enabled", "true")
        .partitionBy("event_date")
        .bucketBy(buckets, USER_KEY, DEVICE_KEY)
        .sortBy(USER_KEY, DEVICE_KEY, "created_at")
        .saveAsTable(table)
    )
    return events.sparkSession.table(table)


def _clustered_events(spark: SparkSession, folder: str, job: str) -> DataFrame:
    """The stored events as a new clustered table."""
    run = new_run_dir(spark, job)
    name = "ridelens_clustered_" + run.rsplit("-", 1)[-1]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return write_clustered_table(load_events(spark, folder), f"{run}/table", name, buckets)


def write_clustered(spark: SparkSession, folder: str) -> DataFrame:
    """The stored events written in the clustered layout and read back."""
    return _clustered_events(spark, folder, "write_clustered").select(*EVENT_COLUMNS, "col_hash", "event_date")


def clustered_booking_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Booking sessions read from the clustered event table, whose rows are not shuffled again."""
    return sessionize_clustered(_clustered_events(spark, folder, "clustered_booking_sessions"))


def _new_export_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The delivered rows that the stored table lacks, loaded once and read back."""
    return load_jobs.incremental_load(spark, folder).select(*EVENT_COLUMNS)


def _touched_entities(new: DataFrame) -> DataFrame:
    return encoded_keys(entity_keys(new)).select(ENC_USER, ENC_DEVICE).distinct()


def _near_history(stored: DataFrame, new: DataFrame, touched: DataFrame) -> DataFrame:
    """All rows of the entities ``touched``, and those of a few others."""
    allrows = stored.select(*EVENT_COLUMNS).unionByName(new.select(*EVENT_COLUMNS))
    return mark_matches(encoded_keys(entity_keys(allrows)), touched, [ENC_USER, ENC_DEVICE]).filter("_may_match")


def touched_history(stored: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(entities of ``new``, full history of those entities over stored + new rows)."""
    touched = _touched_entities(new)
    near = _near_history(stored, new, touched)
    return touched, near.join(touched, [ENC_USER, ENC_DEVICE], "left_semi").select(*EVENT_COLUMNS)


def refresh_sessions(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Booking-session rows of the entities touched by ``new``, recomputed over their whole history."""
    touched = _touched_entities(new)
    history = _near_history(stored, new, touched).select(*EVENT_COLUMNS)
    return session_jobs.booking_sessions_of(history, ordered=False, only=touched)


def replace_sessions(sessions: DataFrame, new: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored session rows with those of the entities touched by ``new`` replaced by ``fresh``."""
    keys, touched = [ENC_USER, ENC_DEVICE], _touched_entities(new)
    marked = mark_matches(encoded_keys(entity_keys(sessions)), touched, keys)
    near = marked.filter("_may_match")
    # Entities that are near the touched ones but not among them are few, so only rows near these are shuffled.
    spared = near.select(*keys).distinct().join(touched, keys, "left_anti")
    spared = tables.write_version(spared, new_run_dir(sessions.sparkSession, "untouched-entities"))
    kept = mark_matches(near, spared, keys, "_may_stay").filter("_may_stay").join(spared, keys, "left_semi")
    kept = kept.select(*sessions.columns).unionByName(marked.filter("NOT _may_match").select(*sessions.columns))
    return kept.unionByName(fresh.select(*sessions.columns))


def incremental_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the stored session rows up to date with the new export rows; returns the rows that were replaced.

    Only the entities that the new rows touch are recomputed, over their whole
    history; all others keep their rows.
    """
    run = new_run_dir(spark, "incremental_sessions")
    stored, new = load_events(spark, folder), _new_export_rows(spark, folder)
    sessions = tables.write_version(session_jobs.booking_sessions_of(stored, ordered=False), f"{run}/sessions_v1")
    fresh = tables.write_version(refresh_sessions(stored, new), f"{run}/fresh")
    tables.write_version(replace_sessions(sessions, new, fresh), f"{run}/sessions_v2")
    return fresh


def refresh_tables(stored: DataFrame, lines: DataFrame, fixes: DataFrame, base: str) -> tuple[DataFrame, DataFrame]:
    """Load new export lines, apply all fixes and rebuild the sessions; returns the new event and session tables.

    Delivered rows are kept as they came in ``base``/delivered, and fixes apply
    to stored and delivered rows anew each time.  So a row counts as loaded even
    after a fix changed or deleted it, and a second run gives the same tables.
    """
    spark, version = stored.sparkSession, uuid.uuid4().hex
    _, counts = load_jobs.load_new_export_rows(lines, stored, f"{base}/delivered", f"{base}/quarantine/{version}")
    tables.write_counts(spark, counts, f"{base}/counts/{version}")
    delivered = tables.read_appended(spark, f"{base}/delivered", EVENT_COLUMNS)
    events = fx.apply_fixes(stored.select(*EVENT_COLUMNS).unionByName(delivered), fixes)
    events = tables.write_version(events, f"{base}/events/{version}")
    return events, tables.write_version(session_jobs.session_summary_of(events), f"{base}/sessions/{version}")


def nightly_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The session table after new exports are loaded and all corrections and deletions applied."""
    lines, fixes = read_table(spark, folder, "event_lines"), read_table(spark, folder, "event_fixes")
    return refresh_tables(load_events(spark, folder), lines, fixes, new_run_dir(spark, "nightly_refresh"))[1]


def session_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Stored session summary merged with the sessions of the new export rows, as a new version.

    Both versions follow from stored slices, to which the new rows are added.
    """
    run = new_run_dir(spark, "session_table_upsert")
    slices = f"{run}/slices"
    session_slices.add_slices(load_events(spark, folder), slices, "stored")
    summary = tables.write_version(session_slices.sessions_from(session_slices.read_slices(spark, slices)), f"{run}/summary_v1")
    session_slices.add_slices(_new_export_rows(spark, folder), slices, "exports")
    return tables.write_version(session_slices.replace_touched_sessions(summary, slices, "exports"), f"{run}/summary_v2")


def daily_zone_figures(events: DataFrame) -> DataFrame:
    """Per city and day: events, users, sessions, booked sessions, ride starts ok and failed."""
    rows = events.groupBy("business_zoned", F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct(F.lower("anonymous_id")).alias("users"),
        F.sum(F.when(F.col("event_name") == RIDE_STARTED_OK, 1).otherwise(0)).cast("bigint").alias("rides_started"),
        F.sum(F.when(F.col("event_name") == RIDE_STARTED_FAILED, 1).otherwise(0)).cast("bigint").alias("rides_failed"),
    )
    s = summaries.session_summary(events, first_row_cols=("business_zoned",))
    sess = s.groupBy("business_zoned", F.to_date("session_start").alias("day")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum(F.when(F.col("booked") == "Y", 1).otherwise(0)).cast("bigint").alias("booked_sessions"),
    )
    kz = encode_key(F.col("business_zoned"))
    rows = rows.withColumn("_z", kz)
    sess = sess.withColumn("_z", kz).withColumnRenamed("business_zoned", "_zone_s")
    j = rows.join(sess, ["_z", "day"], "full")
    zero = F.lit(0).cast("bigint")
    return j.select(
        F.coalesce("business_zoned", "_zone_s").alias("business_zoned"),
        "day",
        F.coalesce("events", zero).alias("events"),
        F.coalesce("users", zero).alias("users"),
        F.coalesce("sessions", zero).alias("sessions"),
        F.coalesce("booked_sessions", zero).alias("booked_sessions"),
        F.coalesce("rides_started", zero).alias("rides_started"),
        F.coalesce("rides_failed", zero).alias("rides_failed"),
    )


def write_daily_report(report: DataFrame, path: str) -> None:
    """Write the report partitioned by day, replacing only the days present in ``report``."""
    report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)


def daily_zone_report(spark: SparkSession, folder: str) -> DataFrame:
    """Daily key figures per city, written partitioned by day and read back."""
    path = new_run_dir(spark, "daily_zone_report")
    write_daily_report(daily_zone_figures(load_events(spark, folder)), path)
    out = spark.read.parquet(path)
    return out.select("business_zoned", "day", "events", "users", "sessions", "booked_sessions", "rides_started",
                      "rides_failed")
