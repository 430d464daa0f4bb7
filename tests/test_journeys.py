import collections

import pytest

from ridelens.operators import journeys
from tests.fixtures import event, frame
from tests.model import order_key, sessions as model_sessions
from tests.test_sessions import random_rows


def brute_paths(rows, top=20):
    labelled = model_sessions(rows)
    by = collections.defaultdict(list)
    for d in labelled:
        by[(d["anonymous_key"], d["device_key"], d["sess_count"])].append(d)
    counts = collections.Counter()
    for rs in by.values():
        rs.sort(key=order_key)
        counts[tuple(r["event_name"] for r in rs)] += 1

    def path_key(p):
        return [(x is not None, x or "") for x in p]

    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], path_key(kv[0])))[:top]
    return [(i + 1, list(p), n) for i, (p, n) in enumerate(ranked)]


def test_long_sessions_rank_with_their_whole_path(spark):

    # Made-up sessions: two of 1,500 equal steps, which differ from a third in the last one only.
    times = [f"2020-06-01 10:{i // 60:02}:{i % 60:02}" for i in range(1500)]
    rows = [event(user, "D", t, "Scooter Selected") for user in "ABC" for t in times[:-1]]
    rows += [event(user, "D", times[-1], "last" if user == "C" else "end") for user in "ABC"]
    got = journeys.session_paths(frame(spark, rows), top=2).collect()
    assert [(r["sessions"], len(r["path"]), r["path"][-1]) for r in got] == [(2, 1500, "end"), (1, 1500, "last")]


def test_paths_match_brute_force(spark):
    rows = random_rows(5, n=400)
    got = [(r["rank"], r["path"], r["sessions"]) for r in journeys.session_paths(frame(spark, rows), top=5).collect()]
    assert got == brute_paths(rows, top=5)


def test_funnel_counts_ordered_steps(spark):

    # Made-up sessions for the test: out-of-order steps do not count.
    rows = [
        event("A", "D", "2020-06-01 10:00:00", "Application Opened"),
        event("A", "D", "2020-06-01 10:01:00", "Scooter Selected"),
        event("A", "D", "2020-06-01 10:02:00", "Ride Started - Successful"),
        event("A", "D", "2020-06-01 10:03:00", "Ride Done - Successful"),
        event("B", "D", "2020-06-01 10:00:00", "Scooter Selected"),
        event("B", "D", "2020-06-01 10:01:00", "Application Opened"),
        event("B", "D", "2020-06-01 10:02:00", "Ride Started - Successful"),
        event("C", "D", "2020-06-01 10:00:00", "Ride Done - Successful"),
    ]
    got = [(r["step"], r["sessions"], r["share"]) for r in journeys.booking_funnel(frame(spark, rows)).collect()]
    assert got == [(1, 2, 1.0), (2, 1, 0.5), (3, 1, 0.5), (4, 1, 0.5)]


@pytest.mark.parametrize("chunk_seconds", [60, 3600])
def test_next_in_entity_matches_sorting(spark, chunk_seconds):
    from pyspark.sql import functions as F

    rows = random_rows(9, n=250)
    got = journeys.next_in_entity(frame(spark, rows), F.col("event_name"), "_next", chunk_seconds=chunk_seconds)
    by = collections.defaultdict(list)
    for r in rows:
        k = tuple(None if r[c] is None else r[c].lower() for c in ("anonymous_id", "context_device_id"))
        by[k].append(r)
    want = []
    for rs in by.values():
        rs.sort(key=order_key)
        for i, r in enumerate(rs):
            want.append((r["created_at"], r["received_at"], r["anonymous_id"], r["event_name"],
                         rs[i + 1]["event_name"] if i + 1 < len(rs) else None))
    cols = ["created_at", "received_at", "anonymous_id", "event_name", "_next"]
    assert sorted((tuple(r[c] for c in cols) for r in got.collect()), key=repr) == sorted(want, key=repr)


def test_long_sessions_are_followed_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(journeys, "SESSION_BLOCK", 3)
    names = ["Ride Done - Successful", "Application Opened", "Map Viewed", "Ride Done - Successful", "Scooter Selected",
             "Application Opened", "Map Viewed", "Ride Started - Successful", "Ride Done - Successful",
             "Rating Screen", "Ride Done - Successful", "Map Viewed", "Ride Done - Successful"]
    rows = [event(None, None, f"2020-06-01 10:{i:02d}:00", n, zone="Rome" if i else None) for i, n in enumerate(names)]
    assert [r.sessions for r in journeys.booking_funnel(frame(spark, rows)).collect()] == [1, 1, 1, 1]
    assert [r.sessions for r in journeys.booking_funnel(frame(spark, rows[:8])).collect()] == [1, 1, 1, 0]
    found = {r.business_zoned: (r.rides_done, r.rated) for r in journeys.rating_after_ride(frame(spark, rows)).collect()}
    assert found == {None: (1, 1), "Rome": (4, 2)}
    assert [r.sessions for r in journeys.booking_funnel(frame(spark, rows).limit(0)).collect()] == [0, 0, 0, 0]
