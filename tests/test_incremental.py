import os

from pyspark.sql import functions as F

from ridelens.plans import maintenance_jobs, session_jobs
from ridelens.sinks import session_slices, tables
from tests.fixtures import event, frame


def test_daily_report_replaces_only_recomputed_days(spark, scratch_dir):
    path = os.path.join(scratch_dir, "report")
    day1 = [event("A", "D", "2020-06-01 10:00:00", "Map Viewed"), event("B", "D", "2020-06-01 11:00:00", "Map Viewed")]
    day2 = [event("A", "D", "2020-06-02 10:00:00", "Ride Started - Successful")]
    maintenance_jobs.write_daily_report(maintenance_jobs.daily_zone_figures(frame(spark, day1 + day2)), path)
    # Recompute only 2020-06-02 with one more event; 2020-06-01 must stay as written.
    more = day2 + [event("C", "E", "2020-06-02 12:00:00", "Ride Started - Failed")]
    maintenance_jobs.write_daily_report(maintenance_jobs.daily_zone_figures(frame(spark, more)), path)
    got = {str(r["day"]): (r["events"], r["users"], r["rides_failed"]) for r in spark.read.parquet(path).collect()}
    assert got == {"2020-06-01": (2, 2, 0), "2020-06-02": (2, 2, 1)}


def test_session_upsert_equals_full_recompute_and_is_idempotent(spark, scratch_dir):
    stored_rows = [
        event("A", "D", "2020-06-01 10:00:00", "Map Viewed"),
        event("A", "D", "2020-06-01 10:20:00", "Map Viewed"),
        event("B", "D", "2020-06-01 10:00:00", "Rating Screen"),
    ]
    # A late row bridges A's two sessions into one; B is untouched; C is new.
    new_rows = [event("A", "D", "2020-06-01 10:10:00", "Ride Done - Successful"),
                event("C", "F", "2020-06-01 09:00:00", "Map Viewed")]
    stored, new = frame(spark, stored_rows), frame(spark, new_rows)
    path = f"{scratch_dir}/slices"
    session_slices.add_slices(stored, path, "stored")
    summary = session_slices.sessions_from(session_slices.read_slices(spark, path))
    assert summary.filter(F.col("anonymous_key") == "a").count() == 2
    full = session_jobs.session_summary_of(frame(spark, stored_rows + new_rows))

    def rows(df):
        return sorted((tuple(r) for r in df.select(*full.columns).collect()), key=repr)

    for run in range(2):  # the second time replaces what the first one added
        session_slices.add_slices(new, path, "late")
        summary = session_slices.replace_touched_sessions(summary, path, "late")
        summary = tables.write_version(summary, f"{scratch_dir}/summary-{run}")
        assert rows(summary) == rows(full)


def test_late_events_add_only_their_own_slices(spark, scratch_dir):
    # Made-up events: one entity without ids that is active all month.
    stored = [event(None, None, f"2020-06-{day:02} 10:{minute:02}:00", "Map Viewed") for day in range(1, 29) for minute in range(60)]
    late = [event(None, None, "2020-06-03 09:50:00", "Ride Done - Successful"), event(None, None, "2020-06-03 12:00:00", "Map Viewed")]
    path = f"{scratch_dir}/slices"
    session_slices.add_slices(frame(spark, stored), path, "stored")
    summary = session_slices.sessions_from(session_slices.read_slices(spark, path))
    session_slices.add_slices(frame(spark, late), path, "late")
    assert session_slices.read_slices(spark, path, "late").count() == 2
    assert session_slices.read_slices(spark, path).count() == 28 * 6 + 2
    found = session_slices.replace_touched_sessions(summary, path, "late")
    full = session_jobs.session_summary_of(frame(spark, stored + late))
    assert sorted(map(repr, found.select(*full.columns).collect())) == sorted(map(repr, full.collect()))
