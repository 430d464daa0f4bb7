"""What loads leave behind besides their rows: target tables, quarantined input, counts and untouched rows."""

import datetime as dt
import gzip
from pathlib import Path

from pyspark.sql import functions as F

from ridelens.functions.hashing import with_row_hash
from ridelens.plans import load_jobs, maintenance_jobs, session_jobs
from ridelens.sinks import tables
from ridelens.sources.text_files import read_text_lines
from tests.fixtures import event, frame
from tests.test_loaders import HEADER

LINES = "line_id bigint, file_name string, line_no int, line string"


def _line(user, time="2020-06-01 10:00:00"):
    return f"{user};Berlin;3.1.13;D;iOS;Map Viewed;{time};{time}"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_text_files_are_loaded_whatever_pieces_they_are_read_in(spark, scratch_dir):
    # Made-up files: a header in each, a data line equal to it, a bad line, line breaks of both kinds, odd names.
    source = Path(scratch_dir) / "in"
    (source / "a b").mkdir(parents=True)
    many = [_line(f"U{i}") for i in range(300)]
    (source / "a b" / "x+1%.csv").write_bytes("\n".join(["﻿" + HEADER, *many, HEADER, ""]).encode())
    (source / "y.csv").write_bytes("\r\n".join([HEADER, _line("V"), "", "bad"]).encode())
    (source / "z.csv.gz").write_bytes(gzip.compress("\n".join([HEADER, _line("W")]).encode()))
    target = f"{scratch_dir}/events"
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        assert read_text_lines(spark, str(source)).count() == 302 + 4 + 2
        result = load_jobs.load_text_files(spark, str(source), target, f"{scratch_dir}/rejected")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert result.counts == {"read": 304, "accepted": 302, "rejected": 2}
    stored = _rows(tables.read_appended(spark, target, ["file_name", "anonymous_id"], result.accepted.schema))
    assert stored == sorted([("a b/x+1%.csv", f"U{i}") for i in range(300)] + [("y.csv", "V"), ("z.csv.gz", "W")])
    rejected = _rows(spark.read.parquet(result.quarantine_path))
    assert rejected == [("a b/x+1%.csv", HEADER, "bad_time"), ("y.csv", "bad", "field_count")]
    assert _rows(load_jobs.counts_by_file(result)) == [("a b/x+1%.csv", 301, 300, 1), ("y.csv", 2, 1, 1), ("z.csv.gz", 1, 1, 0)]


def test_a_new_table_has_its_schema(spark, scratch_dir):
    tables.ensure_table(spark, f"{scratch_dir}/t")
    tables.ensure_table(spark, f"{scratch_dir}/t")
    found = spark.read.parquet(f"{scratch_dir}/t").drop("load_id")
    assert found.columns == load_jobs.HASHED and found.count() == 0
    assert dict(found.dtypes)["created_at"] == "timestamp_ntz"


def test_loads_quarantine_and_count_what_they_refuse(spark, scratch_dir):
    lines = spark.createDataFrame([(i, "f", i, text) for i, text in enumerate([HEADER, _line("U"), "bad", ""])], LINES)
    result = load_jobs.load_export_lines(lines, f"{scratch_dir}/events", f"{scratch_dir}/bad")
    assert result.counts == {"read": 4, "accepted": 1, "rejected": 1}
    assert _rows(spark.read.parquet(f"{scratch_dir}/bad")) == [(2, "field_count")]
    # Made-up bodies: one can't be decoded, one holds an event without times.
    bodies = [(1, "u", 200, "application/json", "{", dt.datetime(2020, 6, 1)), (2, "u", 200, "application/json", '{"event": "x"}', dt.datetime(2020, 6, 1))]
    schema = "request_id long, url string, status int, content_type string, body string, fetched_at timestamp_ntz"
    result = load_jobs.load_api_bodies(spark.createDataFrame(bodies, schema), f"{scratch_dir}/api", f"{scratch_dir}/bad-api")
    assert result.counts == {"read": 2, "accepted": 0, "rejected": 2}
    assert _rows(spark.read.parquet(f"{scratch_dir}/bad-api")) == [(1, "bad_json"), (2, "bad_time")]


def test_sessions_of_untouched_entities_stay_as_stored(spark):
    stored = frame(spark, [event("A", "D", "2020-06-01 10:00:00", "x"), event("B", None, "2020-06-01 10:00:00", "x")])
    new = frame(spark, [event("a", "d", "2020-06-01 09:00:00", "x")])
    old = session_jobs.booking_sessions_of(stored, ordered=False).withColumn("running_ride_count", F.lit(99).cast("long"))
    merged = maintenance_jobs.replace_sessions(old, new, maintenance_jobs.refresh_sessions(stored, new))
    found = _rows(merged.select("anonymous_id", "sess_count", "running_ride_count"))
    assert found == [("A", 1, 0), ("B", 0, 99), ("a", 0, 0)]


def test_second_refresh_changes_nothing(spark, scratch_dir):
    stored = frame(spark, [event("A", "D", "2020-06-01 10:00:00", "x")])
    lines = spark.createDataFrame([(i, "f", i, text) for i, text in enumerate([HEADER, _line("U"), _line("V"), "bad"])], LINES)
    # Made-up requests: delete one delivered event and change the other.
    at = dt.datetime(2020, 6, 1, 10)
    fixes = [(1, "delete", "U", "D", "Map Viewed", at, None, None, None, at), (2, "update", "V", "D", "Map Viewed", at, "Rome", None, None, at)]
    schema = ("fix_id long, op string, anonymous_id string, context_device_id string, event_name string, created_at timestamp_ntz, "
              "business_zoned string, context_app_version string, context_os_name string, issued_at timestamp_ntz")
    runs = [maintenance_jobs.refresh_tables(stored, lines, spark.createDataFrame(fixes, schema), scratch_dir) for _ in range(2)]
    events, sessions = runs[0]
    assert _rows(events.select("anonymous_id", "business_zoned")) == [("A", "Hamburg"), ("V", "Rome")]
    assert [r[0] for r in _rows(sessions)] == ["a", "v"]
    assert [_rows(t) for t in runs[1]] == [_rows(t) for t in runs[0]]


def test_copies_fill_each_others_gaps(spark):
    rows = [
        ("api", event("A", "D", "2020-06-01 10:00:00.123", "Map Viewed", zone="Rome", version="2")),
        ("stored", event("a", "d", "2020-06-01 10:00:00.123999", " Map Viewed ", zone=None, version="1")),
        ("stored", event("a", "d", "2020-06-01 10:00:00.124", "Map Viewed")),
    ]
    hashed = None
    for source, row in rows:
        one = with_row_hash(frame(spark, [row])).withColumn("source", F.lit(source))
        hashed = one if hashed is None else hashed.unionByName(one)
    found = load_jobs.merge_copies(hashed).orderBy("created_at").collect()
    assert [(r.business_zoned, r.context_app_version, r.copies, r.sources) for r in found] == [
        ("Rome", "1", 2, ["api", "stored"]), ("Hamburg", "3.1.13", 1, ["stored"])]


def _shuffles(df):
    return [x for x in df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].split("\n") if "Exchange" in x]


def test_sources_are_unified_in_one_shuffle_without_hashes(spark):
    rows = [event("U", "D", "2020-06-01 10:00:00", "Map Viewed"), event(None, None, "2020-06-01 10:00:00", "Map Viewed")]
    given = frame(spark, [*rows, rows[0]]).withColumn("source", F.lit("stored"))
    given = given.unionByName(frame(spark, rows[:1]).withColumn("source", F.lit("api")))
    unified = load_jobs.unify_sources(given)
    found = {r.anonymous_id: (r.sources, r.col_hash) for r in unified.collect()}
    hashes = {r.anonymous_id: r.col_hash for r in load_jobs.with_row_hash(frame(spark, rows)).collect()}
    assert unified.count() == 2
    assert found == {"U": (["api", "stored"], hashes["U"]), None: (["stored"], hashes[None])}
    assert len(_shuffles(unified)) == 1 and "lower(anonymous_id" in _shuffles(unified)[0]


def test_copies_are_merged_where_their_rows_were_dealt(spark):
    rows = frame(spark, [event("U", "D", "2020-06-01 10:00:00", "Map Viewed")]).withColumn("source", F.lit("stored"))
    merged = load_jobs.merge_copies(rows.unionByName(rows))
    assert [r.copies for r in merged.collect()] == [2]
    assert len(_shuffles(merged)) == 1 and "lower(anonymous_id" in _shuffles(merged)[0]
