import datetime as dt
import random

import pytest

from ridelens.operators.sessions import sessionize
from tests.fixtures import GOLDEN, event, frame, golden_rows
from tests.model import sessions as model_sessions

OUT = ["minute_diff_between_events", "running_ride_count", "sess_count", "succesful_booking",
       "preceeding_event", "event_interval", "pos_in_session", "has_previous", "prev_event_name"]


def _rows(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("chunk_seconds", [3600, 60, 86400])
def test_golden_rows(spark, chunk_seconds):
    df = frame(spark, golden_rows())
    got = sessionize(df, timeline=True, chunk_seconds=chunk_seconds)
    by_time = {(r["anonymous_id"], r["context_device_id"], r["created_at"]): r for r in _rows(got)}
    assert len(by_time) == len(GOLDEN)
    for g in GOLDEN:
        r = by_time[(g[1], g[2], dt.datetime.fromisoformat("2020-06-01 " + g[3]))]
        assert r["minute_diff_between_events"] == g[5], g
        assert r["running_ride_count"] == g[6], g
        assert r["sess_count"] == g[7], g
        assert r["succesful_booking"] == g[8], g
        assert r["preceeding_event"] == g[9], g
        secs = None if r["event_interval"] is None else r["event_interval"].total_seconds()
        assert secs == (None if g[10] is None else pytest.approx(g[10])), g


NAMES = ["Map Viewed", "Application Opened", "Ride Started - Successful", "Ride Done - Successful",
         "Ride Started - Failed", "Rating Screen", "ride done", None]


def random_rows(seed, n=300):
    # Made-up events for the test: few entities, clustered times, ties and repeats.
    rnd = random.Random(seed)
    base = dt.datetime(2020, 6, 1, 23, 0)
    rows = []
    t = {}
    for _ in range(n):
        user = rnd.choice(["A", "a", "B", None])
        dev = rnd.choice(["X", "x", None])
        k = (user and user.lower(), dev and dev.lower())
        step = rnd.choice([0, 1, 30, 899, 899.5, 900, 600, 3600, 7200, 0.25])
        t[k] = t.get(k, base) + dt.timedelta(seconds=step)
        r = event(user, dev, t[k].isoformat(sep=" "), rnd.choice(NAMES),
                  received=(t[k] + dt.timedelta(seconds=rnd.choice([0, 1]))).isoformat(sep=" "),
                  zone=rnd.choice(["Hamburg", None]))
        rows.append(r)
        if rnd.random() < 0.05:
            rows.append(dict(r))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("chunk_seconds", [60, 600, 3600, 86400])
def test_matches_model(spark, seed, chunk_seconds):
    rows = random_rows(seed)
    want = model_sessions(rows)
    got = _rows(sessionize(frame(spark, rows).repartition(5), timeline=True, positions=True, previous=True,
                           chunk_seconds=chunk_seconds))

    def key(r):
        return tuple(str(r[c]) for c in ["anonymous_id", "business_zoned", "context_device_id", "event_name",
                                         "received_at", "created_at"] + OUT)

    assert sorted(map(key, got)) == sorted(map(key, want))
