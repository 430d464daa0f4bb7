from ridelens.sources.http import fetch_responses


def test_fetch_retries_and_records_failures(spark):
    # Made-up requests and a fake transport for the test; no network is used.
    reqs = spark.createDataFrame(
        [(1, "mem://ok"), (2, "mem://flaky"), (3, "mem://down"), (4, "mem://boom")], "request_id bigint, url string"
    )

    def transport(url, headers, params, body):
        calls = transport.calls
        calls[url] = calls.get(url, 0) + 1
        if url == "mem://ok":
            return 200, "fine"
        if url == "mem://flaky":
            return (503, "busy") if calls[url] < 3 else (200, "late")
        if url == "mem://down":
            return 502, "bad gateway"
        raise ConnectionError("refused")

    transport.calls = {}
    got = {r["request_id"]: r for r in fetch_responses(reqs, transport, retries=3, backoff=0.0).collect()}
    assert (got[1]["status"], got[1]["body"], got[1]["attempts"]) == (200, "fine", 1)
    assert (got[2]["status"], got[2]["body"], got[2]["attempts"]) == (200, "late", 3)
    assert (got[3]["status"], got[3]["attempts"]) == (502, 4)
    assert got[4]["status"] is None and got[4]["error"].startswith("ConnectionError") and got[4]["attempts"] == 4
