"""Fetch URLs of a request table in parallel, with retries, into a response table.

Each Spark task fetches the requests of its partition one after another (the
per-row work is the network call itself); a transport function makes the
call, so tests and replays can swap it.  Failures (exceptions and the
statuses 429 and 5xx) are retried with a short backoff; the last
outcome is kept with its status, body, error text and attempt count.  Write
the result to a table so later reads never fetch again.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, types as T

# The fetch runs in Python workers; shipping this module's code with the task
# lets workers run it even where the package is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RESPONSE_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("attempts", T.IntegerType()),
    ]
)

# Returns status, text and, if known, the content type.
Transport = Callable[[str, dict | None, dict | None, str | None], tuple]


def is_unanswered(status: int | None) -> bool:
    """Whether an attempt counts as failed: no answer, too many requests or a server error."""
    return status is None or status == 429 or status >= 500


def urllib_transport(url: str, headers: dict | None = None, params: dict | None = None, body: str | None = None,
                     timeout: float = 30.0) -> tuple[int, str, str | None]:
    """GET (or POST with a body) ``url`` with query ``params``; returns (status, text, content type)."""
    if params:
        url = url + ("&" if "?" in url else "?") + urllib.parse.urlencode(params)
    data = body.encode("utf-8") if body else None
    req = urllib.request.Request(url, data=data, headers=dict(headers or {}))
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return int(status), resp.read().decode("utf-8", errors="replace"), resp.headers.get_content_type()
    except urllib.error.HTTPError as e:
        return int(e.code), e.read().decode("utf-8", errors="replace"), e.headers.get_content_type()


def _fetch_one(transport: Transport, row, retries: int, backoff: float) -> tuple:
    status, text, kind, error, attempt = None, None, None, None, 0
    for attempt in range(1, retries + 2):
        try:
            status, text, *kinds = transport(row["url"], row.get("headers"), row.get("params"), row.get("body"))
            kind, error = (kinds or [None])[0], None
            if not is_unanswered(status):
                break
        except Exception as exc:  # the error text is the outcome of a failed request
            status, text, kind, error = None, None, None, f"{type(exc).__name__}: {exc}"
        if attempt <= retries and backoff:
            time.sleep(backoff * attempt)
    return row["request_id"], row["url"], status, kind, text, error, attempt


def fetch_responses(requests: DataFrame, transport: Transport = urllib_transport, retries: int = 3,
                    backoff: float = 0.5, partitions: int | None = None) -> DataFrame:
    """One response row per request: ``request_id, url, status, content_type, body, error, attempts``.

    ``requests`` needs ``request_id`` and ``url``; optional ``headers`` and
    ``params`` (maps) and ``body`` are passed to the transport.  Requests are
    spread over ``partitions`` tasks (default: the cluster's parallelism).
    """
    cols = [c for c in ("request_id", "url", "headers", "params", "body") if c in requests.columns]
    n = partitions or requests.sparkSession.sparkContext.defaultParallelism
    spread = requests.select(*cols).repartition(n, "request_id")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [_fetch_one(transport, r, retries, backoff) for r in pdf.to_dict("records")]
            out = pd.DataFrame(rows, columns=RESPONSE_SCHEMA.fieldNames())
            yield out.astype({"status": "Int32", "attempts": "int32"})

    return spread.mapInPandas(run, RESPONSE_SCHEMA)
