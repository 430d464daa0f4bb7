import json

from ridelens.plans import sync_jobs
from ridelens.sinks import tables
from tests.fixtures import event, frame

# Made-up events of two users, as the export API sends them.
EVENTS = {
    user: {
        "anonymousId": user, "event": "Map Viewed", "context": {"device": {"id": "D"}},
        "receivedAt": f"2020-06-01T10:00:{second}.000Z", "createdAt": "2020-06-01T10:00:00.000Z",
    }
    for user, second in (("A", "01"), ("B", "05"), ("b", "03"), ("C", "01"))
}


class Api:
    """A made-up API that answers from a dictionary."""

    def __init__(self, answers):
        self.answers = answers

    def __call__(self, url, headers, params, body):
        if url not in self.answers:
            raise ConnectionError("refused")
        status, users = self.answers[url]
        return status, json.dumps([EVENTS[u] for u in users]) if status == 200 else "<html>", "application/json"


def _users(rows):
    return sorted((r.anonymous_id, r.received_at.second) for r in rows.collect())


def test_events_are_appended_once_over_several_runs(spark, scratch_dir):
    requests = spark.createDataFrame([(i, f"mem://{i}") for i in range(1, 5)], "request_id long, url string")
    stored = frame(spark, [event("a", "d", "2020-06-01 10:00:00", " Map Viewed")])
    first = Api({"mem://1": (200, "AB"), "mem://2": (404, ""), "mem://3": (503, "")})
    found = sync_jobs.sync_events(requests, stored, scratch_dir, first, retries=1, backoff=0.0, parts=2)
    assert _users(found) == [("B", 5)]
    # The answered requests would now fail; only the other two are fetched.
    second = Api({"mem://3": (200, "bC"), "mem://4": (200, "CC")})
    found = sync_jobs.sync_events(requests, stored, scratch_dir, second, retries=0, backoff=0.0, parts=2)
    assert _users(found) == [("B", 5), ("C", 1)]
    # A run that stopped before it noted its answers as loaded decodes them again and appends nothing.
    loads = tables.read_appended(spark, f"{scratch_dir}/loaded", schema=sync_jobs.LOADED)
    assert loads.count() > 0
    again = sync_jobs.sync_events(requests, stored, scratch_dir, Api({}), retries=0, backoff=0.0, parts=1)
    assert _users(again) == [("B", 5), ("C", 1)]
    assert sync_jobs.answered_requests(spark, scratch_dir).count() == 4


def test_the_copy_received_first_is_kept(spark, scratch_dir):
    requests = spark.createDataFrame([(1, "mem://1"), (2, "mem://2")], "request_id long, url string")
    api = Api({"mem://1": (200, "B"), "mem://2": (200, "b")})
    found = sync_jobs.sync_events(requests, frame(spark, []), scratch_dir, api, backoff=0.0)
    assert _users(found) == [("b", 3)]
