"""Small tables of keys decide which rows of a large table are shuffled."""

from pyspark.sql import functions as F

from ridelens.operators import fixes
from ridelens.operators.key_filter import mark_matches
from ridelens.plans import load_jobs, maintenance_jobs
from tests.fixtures import event, frame


def test_every_match_is_marked_and_few_others(spark):
    rows = spark.range(5000).select(F.when(F.col("id") > 0, F.col("id")).alias("a"), (F.col("id") % 7).cast("string").alias("b"))
    marked = mark_matches(rows, rows.filter("a IS NULL OR a % 50 = 0"), ["a", "b"])
    assert marked.columns == ["a", "b", "_may_match"] and marked.count() == 5000
    assert marked.filter("(a IS NULL OR a % 50 = 0) AND NOT _may_match").count() == 0
    assert marked.filter("_may_match").count() < 200
    assert mark_matches(rows, rows.limit(0), ["a"]).filter("_may_match").count() == 0


def test_only_events_with_a_request_are_joined(spark):
    rows = [event(f"U{i}", None, "2020-06-01 10:00:00", "Map Viewed") for i in range(40)]
    requests = frame(spark, rows[:2]).withColumns(
        {"fix_id": F.monotonically_increasing_id(), "issued_at": F.col("created_at"), "op": F.lit("delete")}
    )
    fixed = fixes.apply_fixes(frame(spark, rows), requests)
    assert sorted(r.anonymous_id for r in fixed.collect()) == sorted(f"U{i}" for i in range(2, 40))
    assert "getbit" in fixed._jdf.queryExecution().optimizedPlan().toString()


def test_only_rows_of_the_batch_times_are_matched(spark):
    stored = frame(spark, [event("U", "D", f"2020-06-01 10:{i:02d}:00", "Map Viewed") for i in range(50)])
    batch = load_jobs.with_row_hash(stored.limit(50).filter("minute(created_at) < 3"))
    known = load_jobs.known_hashes(batch, stored)
    assert known.count() == 3
    assert "getbit" in known._jdf.queryExecution().optimizedPlan().toString()


def test_sessions_of_untouched_entities_stay(spark):
    old = frame(spark, [event(f"U{i}", None, "2020-06-01 10:00:00", "Map Viewed") for i in range(30)])
    new = frame(spark, [event("u3", None, "2020-06-01 10:05:00", "Map Viewed")])
    _, history = maintenance_jobs.touched_history(old, new)
    assert sorted(r.anonymous_id for r in history.collect()) == ["U3", "u3"]
    assert "getbit" in history._jdf.queryExecution().optimizedPlan().toString()
    kept = maintenance_jobs.replace_sessions(old, new, history)
    assert sorted(r.anonymous_id for r in kept.collect()) == sorted([f"U{i}" for i in range(30)] + ["u3"])


def test_only_slices_tell_whose_sessions_are_recomputed(spark):
    old = frame(spark, [event(f"U{i}", None, f"2020-06-01 10:{i:02d}:00", "Map Viewed") for i in range(30)])
    new = frame(spark, [event("u3", None, "2020-06-01 10:05:00", "Map Viewed")])
    fresh = maintenance_jobs.refresh_sessions(old, new)
    assert sorted(r.anonymous_id for r in fresh.collect()) == ["U3", "u3"]
    semi_joins = [x for x in fresh._jdf.queryExecution().optimizedPlan().toString().split("Join ")[1:] if x.startswith("LeftSemi")]
    # The kept side of the join is a window over slices, not the events themselves.
    assert len(semi_joins) == 1 and "c_session" in semi_joins[0].split("\n")[1]
