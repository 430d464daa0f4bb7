"""Approximate answers stay within their stated error of the exact ones."""

import math
import os

import pytest

from ridelens.plans import activity_jobs, session_jobs
from ridelens.plans.report_sql import SESSION_ROWS_CTE, TIMELINE_ROWS_CTE
from tests.compare import duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


EXACT_TTB = TIMELINE_ROWS_CTE + """
SELECT business_zoned, count(*) AS n, quantile_disc(s, 0.5), quantile_disc(s, 0.9), quantile_disc(s, 0.99)
FROM (SELECT business_zoned, (epoch_us(created_at) - epoch_us(anchor.t)) / 1e6 AS s FROM chosen
      WHERE event_name = 'Ride Started - Successful' AND anchor.n = 'Application Opened') GROUP BY ALL
"""

EXACT_DURATION = SESSION_ROWS_CTE + """
SELECT first_zone, count(*), quantile_disc(s, 0.5), quantile_disc(s, 0.9), quantile_disc(s, 0.99)
FROM (SELECT first_zone, (epoch_us(session_end) - epoch_us(session_start)) / 1e6 AS s FROM sessions
      WHERE event_count >= 2) GROUP BY ALL
"""

EXACT_ENTITIES = """
SELECT CAST(created_at AS DATE), count(*),
  count(DISTINCT (coalesce('#' || lower(anonymous_id), ''), coalesce('#' || lower(context_device_id), '')))
FROM mobile_events GROUP BY ALL
"""


def _close(a, b, rel):
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)


@pytest.mark.parametrize("job,exact", [
    (session_jobs.approx_time_to_book_quantiles, EXACT_TTB),
    (session_jobs.approx_session_duration_quantiles, EXACT_DURATION),
])
def test_quantiles_within_two_percent(spark, folder, job, exact):
    want = {r[0]: r[1:] for r in duck(folder).execute(exact).fetchall()}
    got = {r[0]: tuple(r[1:]) for r in job(spark, folder).collect()}
    assert set(got) == set(want)
    for k, (n, p50, p90, p99) in got.items():
        wn, w50, w90, w99 = want[k]
        assert n == wn
        for g, w in ((p50, w50), (p90, w90), (p99, w99)):
            assert _close(g, w, 0.02), (k, g, w)


def test_daily_entities_within_five_percent(spark, folder):
    want = {r[0]: r[1:] for r in duck(folder).execute(EXACT_ENTITIES).fetchall()}
    got = {r["day"]: (r["rows"], r["approx_entities"]) for r in activity_jobs.approx_daily_entities(spark, folder).collect()}
    assert set(got) == set(want)
    for day, (rows, est) in got.items():
        assert rows == want[day][0]
        assert _close(est, want[day][1], 0.05), (day, est, want[day][1])
