"""DuckDB SQL stating what the report jobs return, over views named after the tables.

These are independent statements of the same rules (plain window functions
over whole entities), used to check the Spark jobs on sample tables.
"""

# Entity order of the stored event table inside one entity.
_ENTITY_ORDER = (
    "created_at, received_at, anonymous_id NULLS FIRST, business_zoned NULLS FIRST, "
    "context_app_version NULLS FIRST, context_device_id NULLS FIRST, context_os_name NULLS FIRST, "
    "event_name NULLS FIRST"
)

_BOOKING = (
    "(contains(event_name, 'Ride Started') OR contains(event_name, 'Ride Done') "
    "OR contains(event_name, 'Rating Screen'))"
)


def session_rows_ctes(source: str = "mobile_events", order: str = _ENTITY_ORDER) -> str:
    """CTE definitions (without WITH) labelling the rows of ``source`` with sessions."""
    return _SESSION_CTES.replace("__SOURCE__", source).replace("__ORDER__", order)


_SESSION_CTES = """
keyed AS (
  SELECT *, lower(anonymous_id) AS anonymous_key, lower(context_device_id) AS device_key
  FROM __SOURCE__
),
gapped AS (
  SELECT *,
    row_number() OVER w AS rn,
    CAST(coalesce((epoch_us(created_at) - epoch_us(lag(created_at) OVER w) + 500000) // 60000000, 0) AS INTEGER)
      AS minute_diff_between_events,
    CAST(sum(CASE WHEN contains(event_name, 'Ride Done') THEN 1 ELSE 0 END)
      OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_ride_count,
    CASE WHEN """ + _BOOKING + """ THEN 1 ELSE 0 END AS is_booking
  FROM keyed
  WINDOW w AS (PARTITION BY anonymous_key, device_key ORDER BY __ORDER__)
),
sessioned AS (
  SELECT *,
    CAST(sum(CASE WHEN minute_diff_between_events >= 15 THEN 1 ELSE 0 END)
      OVER (PARTITION BY anonymous_key, device_key ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
      AS BIGINT) AS sess_count
  FROM gapped
),
labelled AS (
  SELECT *,
    CASE WHEN max(is_booking) OVER (PARTITION BY anonymous_key, device_key, sess_count) = 1
      THEN 'Y' ELSE 'N' END AS succesful_booking
  FROM sessioned
),
sessions AS (
  SELECT anonymous_key, device_key, sess_count,
    min(created_at) AS session_start, max(created_at) AS session_end,
    count(*) AS event_count,
    CASE WHEN max(is_booking) = 1 THEN 'Y' ELSE 'N' END AS booked,
    arg_min_null(business_zoned, rn) AS first_zone,
    arg_min_null(context_app_version, rn) AS first_version,
    arg_min_null(context_os_name, rn) AS first_os
  FROM labelled GROUP BY ALL
)
"""

# Rows of the event table with gap minute, running ride count, session number and booking flag.
SESSION_ROWS_CTE = "WITH " + session_rows_ctes()

BOOKING_SESSIONS_SQL = SESSION_ROWS_CTE + """
SELECT anonymous_id, business_zoned, context_app_version, context_device_id, context_os_name, event_name,
  received_at, created_at, minute_diff_between_events, running_ride_count, sess_count, succesful_booking
FROM labelled ORDER BY lower(anonymous_id) NULLS LAST, created_at
"""

# The stored events in one batch: none is late, and sessions are closed up to an hour before the last event.
STREAM_BOOKING_SESSIONS_SQL = SESSION_ROWS_CTE + """
SELECT anonymous_id, business_zoned, context_app_version, context_device_id, context_os_name, event_name,
  received_at, created_at, minute_diff_between_events, running_ride_count, sess_count, succesful_booking
FROM labelled
QUALIFY max(epoch_us(created_at)) OVER (PARTITION BY anonymous_key, device_key, sess_count) + 899499999
  <= (SELECT max(epoch_us(created_at)) // 1000 * 1000 - 3600000000 FROM mobile_events)
"""

# Timeline: anchors are the latest strictly earlier marker of the matching kind, else the first row.
TIMELINE_ROWS_CTE = SESSION_ROWS_CTE + f""",
anchored AS (
  SELECT *,
    last_value(CASE WHEN event_name IN ('Application Opened', 'Ride Started - Successful')
      THEN {{'n': event_name, 't': created_at}} END IGNORE NULLS)
      OVER (PARTITION BY anonymous_key, device_key ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a_start,
    last_value(CASE WHEN event_name IN ('Ride Started - Successful', 'Ride Done - Successful')
      THEN {{'n': event_name, 't': created_at}} END IGNORE NULLS)
      OVER (PARTITION BY anonymous_key, device_key ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS a_done,
    first_value({{'n': event_name, 't': created_at}})
      OVER (PARTITION BY anonymous_key, device_key ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a_first
  FROM labelled
),
chosen AS (
  SELECT *,
    CASE WHEN rn = 1 THEN NULL
         WHEN event_name = 'Ride Started - Successful' THEN coalesce(a_start, a_first)
         WHEN event_name = 'Ride Done - Successful' THEN coalesce(a_done, a_first) END AS anchor
  FROM anchored
)
"""

BOOKING_TIMELINE_SQL = TIMELINE_ROWS_CTE + """
SELECT anonymous_id, business_zoned, context_app_version, context_device_id, context_os_name, created_at,
  running_ride_count, sess_count, succesful_booking, anchor.n AS preceeding_event, event_name,
  created_at - anchor.t AS event_interval
FROM chosen ORDER BY lower(anonymous_id) NULLS LAST, created_at
"""

SESSION_SUMMARY_SQL = SESSION_ROWS_CTE + """
SELECT anonymous_key, device_key, sess_count, session_start, session_end, event_count, booked FROM sessions
"""

BOOKING_RECOVERY_SQL = SESSION_ROWS_CTE + """,
recovery AS (
  SELECT n.anonymous_key, n.device_key, n.sess_count, n.session_end, min(y.session_start) AS next_booked_start
  FROM sessions n LEFT JOIN sessions y
    ON y.anonymous_key = n.anonymous_key AND y.booked = 'Y' AND y.session_start > n.session_end
  WHERE n.booked = 'N' AND n.anonymous_key IS NOT NULL
  GROUP BY ALL
)
SELECT anonymous_key, device_key, sess_count, session_end, next_booked_start IS NOT NULL AS recovered, next_booked_start,
  (epoch_us(next_booked_start) - epoch_us(session_end)) / 1e6 AS seconds_to_booking
FROM recovery
"""

SESSIONS_PER_ENTITY_SQL = SESSION_ROWS_CTE + """
SELECT anonymous_key, device_key, count(*) AS sessions,
  CAST(sum(CASE WHEN booked = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS booked_sessions,
  CAST(sum(event_count) AS BIGINT) AS events, min(session_start) AS first_at, max(session_end) AS last_at
FROM sessions GROUP BY ALL
"""

SESSION_LENGTH_HISTOGRAM_SQL = SESSION_ROWS_CTE + """
SELECT event_count, count(*) AS sessions,
  CAST(sum(CASE WHEN booked = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS booked_sessions,
  sum(CASE WHEN booked = 'Y' THEN 1 ELSE 0 END) / count(*) AS booked_share,
  quantile_disc((epoch_us(session_end) - epoch_us(session_start)) / 6e7, 0.5) AS median_minutes
FROM sessions GROUP BY ALL
"""

SESSION_LENGTH_HISTOGRAM_BY_ZONE_SQL = SESSION_ROWS_CTE + """
SELECT first_zone AS business_zoned, event_count, count(*) AS sessions,
  CAST(sum(CASE WHEN booked = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS booked_sessions,
  sum(CASE WHEN booked = 'Y' THEN 1 ELSE 0 END) / count(*) AS booked_share,
  quantile_disc((epoch_us(session_end) - epoch_us(session_start)) / 6e7, 0.5) AS median_minutes
FROM sessions GROUP BY ALL
"""

BOOKING_RATE_BY_APP_VERSION_SQL = SESSION_ROWS_CTE + """
SELECT first_version AS context_app_version, count(*) AS sessions,
  CAST(sum(CASE WHEN booked = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS booked_sessions,
  sum(CASE WHEN booked = 'Y' THEN 1 ELSE 0 END) / count(*) AS booking_rate
FROM sessions GROUP BY ALL
"""

BOOKING_RATE_BY_OS_SQL = SESSION_ROWS_CTE + """
SELECT first_os AS context_os_name, count(*) AS sessions,
  CAST(sum(CASE WHEN booked = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS booked_sessions,
  sum(CASE WHEN booked = 'Y' THEN 1 ELSE 0 END) / count(*) AS booking_rate
FROM sessions GROUP BY ALL
"""

BOOKING_RATE_BY_ZONE_DAY_SQL = SESSION_ROWS_CTE + """
SELECT first_zone AS business_zoned, CAST(session_start AS DATE) AS session_date, count(*) AS sessions,
  CAST(sum(CASE WHEN booked = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS booked_sessions,
  sum(CASE WHEN booked = 'Y' THEN 1 ELSE 0 END) / count(*) AS booking_rate
FROM sessions GROUP BY ALL
"""

GAP_THRESHOLD_SWEEP_SQL = SESSION_ROWS_CTE + """,
thresholds AS (SELECT unnest([5, 10, 15, 20, 30, 45, 60]) AS gap_minutes),
per_t AS (
  SELECT t.gap_minutes, g.anonymous_key, g.device_key, g.is_booking,
    sum(CASE WHEN g.rn = 1 OR g.minute_diff_between_events >= t.gap_minutes THEN 1 ELSE 0 END)
      OVER (PARTITION BY t.gap_minutes, g.anonymous_key, g.device_key ORDER BY g.rn
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess
  FROM gapped g, thresholds t
),
s AS (SELECT gap_minutes, anonymous_key, device_key, sess, max(is_booking) AS b FROM per_t GROUP BY ALL)
SELECT CAST(gap_minutes AS INTEGER) AS gap_minutes, count(*) AS sessions,
  CAST(sum(b) AS BIGINT) AS booked_sessions
FROM s GROUP BY ALL
"""

EVENT_TRANSITIONS_SQL = SESSION_ROWS_CTE + """,
pairs AS (
  SELECT lag(event_name) OVER w AS from_event, event_name AS to_event,
    lag(sess_count) OVER w AS prev_sess, sess_count
  FROM labelled WINDOW w AS (PARTITION BY anonymous_key, device_key ORDER BY rn)
),
counted AS (
  SELECT from_event, to_event, count(*) AS transitions FROM pairs
  WHERE prev_sess IS NOT NULL AND prev_sess = sess_count GROUP BY ALL
)
SELECT from_event, to_event, transitions,
  transitions / sum(transitions) OVER (PARTITION BY from_event) AS share
FROM counted
"""

BOOKING_FUNNEL_SQL = SESSION_ROWS_CTE + """,
s1 AS (SELECT anonymous_key, device_key, sess_count, min(rn) AS p FROM labelled
       WHERE event_name = 'Application Opened' GROUP BY ALL),
s2 AS (SELECT l.anonymous_key, l.device_key, l.sess_count, min(l.rn) AS p FROM labelled l
       JOIN s1 ON l.anonymous_key IS NOT DISTINCT FROM s1.anonymous_key
        AND l.device_key IS NOT DISTINCT FROM s1.device_key AND l.sess_count = s1.sess_count
       WHERE l.event_name = 'Scooter Selected' AND l.rn > s1.p GROUP BY ALL),
s3 AS (SELECT l.anonymous_key, l.device_key, l.sess_count, min(l.rn) AS p FROM labelled l
       JOIN s2 ON l.anonymous_key IS NOT DISTINCT FROM s2.anonymous_key
        AND l.device_key IS NOT DISTINCT FROM s2.device_key AND l.sess_count = s2.sess_count
       WHERE l.event_name = 'Ride Started - Successful' AND l.rn > s2.p GROUP BY ALL),
s4 AS (SELECT l.anonymous_key, l.device_key, l.sess_count, min(l.rn) AS p FROM labelled l
       JOIN s3 ON l.anonymous_key IS NOT DISTINCT FROM s3.anonymous_key
        AND l.device_key IS NOT DISTINCT FROM s3.device_key AND l.sess_count = s3.sess_count
       WHERE l.event_name = 'Ride Done - Successful' AND l.rn > s3.p GROUP BY ALL),
c AS (
  SELECT 1 AS step, 'Application Opened' AS event_name, (SELECT count(*) FROM s1) AS sessions
  UNION ALL SELECT 2, 'Scooter Selected', (SELECT count(*) FROM s2)
  UNION ALL SELECT 3, 'Ride Started - Successful', (SELECT count(*) FROM s3)
  UNION ALL SELECT 4, 'Ride Done - Successful', (SELECT count(*) FROM s4)
)
SELECT CAST(step AS INTEGER) AS step, event_name, sessions,
  CASE WHEN (SELECT count(*) FROM s1) > 0 THEN sessions / (SELECT count(*) FROM s1) END AS share
FROM c ORDER BY step
"""

TOP_SESSION_PATHS_SQL = SESSION_ROWS_CTE + """,
paths AS (
  SELECT anonymous_key, device_key, sess_count, list(event_name ORDER BY rn) AS path
  FROM labelled GROUP BY ALL
),
counted AS (SELECT path, count(*) AS sessions FROM paths GROUP BY ALL),
ranked AS (SELECT path, sessions, row_number() OVER (ORDER BY sessions DESC, path ASC) AS rank FROM counted)
SELECT CAST(rank AS INTEGER) AS rank, path, sessions FROM ranked WHERE rank <= 20 ORDER BY rank
"""

RATING_AFTER_RIDE_SQL = SESSION_ROWS_CTE + """,
marked AS (
  SELECT *, max(CASE WHEN contains(event_name, 'Rating Screen') THEN rn END)
    OVER (PARTITION BY anonymous_key, device_key, sess_count) AS last_rating
  FROM labelled
)
SELECT business_zoned, count(*) AS rides_done,
  CAST(sum(CASE WHEN last_rating > rn THEN 1 ELSE 0 END) AS BIGINT) AS rated,
  sum(CASE WHEN last_rating > rn THEN 1 ELSE 0 END) / count(*) AS rated_share
FROM marked WHERE event_name = 'Ride Done - Successful' GROUP BY ALL
"""

OPEN_CONVERSION_SQL = f"""
WITH m AS (
  SELECT lower(anonymous_id) AS anonymous_key, lower(context_device_id) AS device_key, event_name, created_at,
    lead(event_name) OVER w AS next_name, lead(created_at) OVER w AS next_at
  FROM mobile_events WHERE event_name IN ('Application Opened', 'Ride Started - Successful')
  WINDOW w AS (PARTITION BY lower(anonymous_id), lower(context_device_id) ORDER BY {_ENTITY_ORDER})
)
SELECT anonymous_key, device_key, created_at AS opened_at,
  coalesce(next_name = 'Ride Started - Successful', false) AS converted,
  CASE WHEN next_name = 'Ride Started - Successful' THEN next_at END AS started_at,
  CASE WHEN next_name = 'Ride Started - Successful'
    THEN (epoch_us(next_at) - epoch_us(created_at)) / 1e6 END AS seconds_to_start
FROM m WHERE event_name = 'Application Opened'
"""

DAILY_RIDES_SQL = """
SELECT lower(anonymous_id) AS anonymous_key, CAST(created_at AS DATE) AS ride_date, count(*) AS rides
FROM mobile_events WHERE event_name = 'Ride Started - Successful' GROUP BY ALL
"""

TIME_TO_BOOK_BY_ZONE_SQL = TIMELINE_ROWS_CTE + """
SELECT business_zoned, count(*) AS starts,
  min(s) AS min_seconds, max(s) AS max_seconds, avg(s) AS mean_seconds, quantile_disc(s, 0.5) AS median_seconds
FROM (SELECT business_zoned, (epoch_us(created_at) - epoch_us(anchor.t)) / 1e6 AS s FROM chosen
      WHERE event_name = 'Ride Started - Successful' AND anchor.n = 'Application Opened')
GROUP BY ALL
"""

RIDE_DURATION_BY_ZONE_DAY_SQL = TIMELINE_ROWS_CTE + """
SELECT business_zoned, ride_date, count(*) AS rides, sum(s) AS total_seconds, avg(s) AS mean_seconds,
  max(s) AS max_seconds
FROM (SELECT business_zoned, CAST(created_at AS DATE) AS ride_date,
        (epoch_us(created_at) - epoch_us(anchor.t)) / 1e6 AS s FROM chosen
      WHERE event_name = 'Ride Done - Successful' AND anchor.n = 'Ride Started - Successful')
GROUP BY ALL
"""

USER_DAILY_ACTIVITY_SQL = SESSION_ROWS_CTE + """,
d AS (
  SELECT lower(anonymous_id) AS anonymous_key, CAST(created_at AS DATE) AS day, count(*) AS events,
    count(DISTINCT lower(context_device_id)) AS devices,
    CAST(sum(CASE WHEN event_name = 'Ride Started - Successful' THEN 1 ELSE 0 END) AS BIGINT) AS rides_started
  FROM mobile_events GROUP BY ALL
),
s AS (
  SELECT anonymous_key, CAST(session_start AS DATE) AS day, count(*) AS sessions_started,
    CAST(sum(CASE WHEN booked = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS booked_sessions_started
  FROM sessions GROUP BY ALL
)
SELECT d.anonymous_key, d.day, d.events, d.devices,
  coalesce(s.sessions_started, 0) AS sessions_started,
  coalesce(s.booked_sessions_started, 0) AS booked_sessions_started, d.rides_started
FROM d LEFT JOIN s ON d.anonymous_key IS NOT DISTINCT FROM s.anonymous_key AND d.day = s.day
"""

WEEKLY_RETENTION_SQL = """
WITH a AS (
  SELECT DISTINCT lower(anonymous_id) AS u, CAST(date_trunc('week', created_at) AS DATE) AS week
  FROM mobile_events WHERE anonymous_id IS NOT NULL
),
c AS (SELECT u, min(week) AS cohort_week FROM a GROUP BY u),
z AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((a.week - c.cohort_week) // 7 AS INTEGER) AS week_offset, count(*) AS users, z.cohort_size
FROM a JOIN c USING (u) JOIN z USING (cohort_week) GROUP BY ALL
"""

FIRST_BOOKING_LATENCY_SQL = """
SELECT lower(anonymous_id) AS anonymous_key, min(created_at) AS first_seen,
  min(CASE WHEN event_name = 'Ride Started - Successful' THEN created_at END) AS first_start,
  (epoch_us(min(CASE WHEN event_name = 'Ride Started - Successful' THEN created_at END))
    - epoch_us(min(created_at))) / 1e6 AS seconds_to_first_start
FROM mobile_events WHERE anonymous_id IS NOT NULL GROUP BY ALL
"""

TOP_ENTITIES_SQL = """
WITH c AS (
  SELECT lower(anonymous_id) AS anonymous_key, lower(context_device_id) AS device_key, count(*) AS events
  FROM mobile_events GROUP BY ALL
)
SELECT CAST(row_number() OVER (ORDER BY events DESC, anonymous_key ASC NULLS FIRST, device_key ASC NULLS FIRST)
  AS INTEGER) AS rank, anonymous_key, device_key, events, events / (SELECT count(*) FROM mobile_events) AS share
FROM c ORDER BY rank LIMIT 10
"""

ENTITY_CASE_VARIANTS_SQL = """
WITH s AS (
  SELECT 'anonymous_id' AS kind, lower(anonymous_id) AS id_key, anonymous_id AS sp, count(*) AS n
  FROM mobile_events WHERE anonymous_id IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT 'device', lower(context_device_id), context_device_id, count(*)
  FROM mobile_events WHERE context_device_id IS NOT NULL GROUP BY ALL
)
SELECT kind, id_key, count(*) AS spellings, CAST(sum(n) AS BIGINT) AS rows,
  CAST(sum(n) - max(n) AS BIGINT) AS minority_rows
FROM s GROUP BY ALL HAVING count(*) >= 2
"""

SHARED_DEVICES_SQL = """
SELECT lower(context_device_id) AS device_key, count(DISTINCT lower(anonymous_id)) AS users, count(*) AS events,
  min(created_at) AS first_at, max(created_at) AS last_at
FROM mobile_events WHERE context_device_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT lower(anonymous_id)) >= 2
"""

MULTI_DEVICE_USERS_SQL = """
SELECT lower(anonymous_id) AS anonymous_key, count(DISTINCT lower(context_device_id)) AS devices, count(*) AS events,
  min(created_at) AS first_at, max(created_at) AS last_at
FROM mobile_events WHERE anonymous_id IS NOT NULL GROUP BY ALL HAVING count(DISTINCT lower(context_device_id)) >= 2
"""

IDENTITY_CLUSTERS_SQL = """
WITH RECURSIVE
pairs AS (
  SELECT DISTINCT lower(anonymous_id) AS u, lower(context_device_id) AS d FROM mobile_events
  WHERE anonymous_id IS NOT NULL AND context_device_id IS NOT NULL
),
edges AS (
  SELECT DISTINCT a.u AS src, b.u AS dst FROM pairs a JOIN pairs b ON a.d = b.d
),
nodes AS (SELECT DISTINCT lower(anonymous_id) AS u FROM mobile_events WHERE anonymous_id IS NOT NULL),
reach(node, other) AS (
  SELECT u, u FROM nodes
  UNION
  SELECT r.node, e.dst FROM reach r JOIN edges e ON r.other = e.src
),
comp AS (SELECT node, min(other) AS cluster_key FROM reach GROUP BY node)
SELECT node AS anonymous_key, cluster_key, count(*) OVER (PARTITION BY cluster_key) AS cluster_size FROM comp
"""

FAILED_START_RATE_SQL = """
SELECT business_zoned, CAST(created_at AS DATE) AS start_date,
  CAST(sum(CASE WHEN event_name = 'Ride Started - Successful' THEN 1 ELSE 0 END) AS BIGINT) AS starts_ok,
  CAST(sum(CASE WHEN event_name = 'Ride Started - Failed' THEN 1 ELSE 0 END) AS BIGINT) AS starts_failed,
  sum(CASE WHEN event_name = 'Ride Started - Failed' THEN 1 ELSE 0 END) / count(*) AS failed_share
FROM mobile_events WHERE event_name IN ('Ride Started - Successful', 'Ride Started - Failed') GROUP BY ALL
"""

EVENT_NAME_COUNTS_SQL = """
SELECT event_name, count(*) AS rows,
  count(DISTINCT (coalesce('#' || lower(anonymous_id), ''), coalesce('#' || lower(context_device_id), ''))) AS entities,
  min(created_at) AS first_at, max(created_at) AS last_at,
  trim(regexp_replace(lower(event_name), '\\s+', ' ', 'g')) AS folded
FROM mobile_events GROUP BY event_name
"""

HOURLY_EVENT_COUNTS_SQL = """
SELECT date_trunc('hour', created_at) AS hour, event_name, count(*) AS events,
  count(DISTINCT (coalesce('#' || lower(anonymous_id), ''), coalesce('#' || lower(context_device_id), ''))) AS entities
FROM mobile_events GROUP BY ALL
"""

APP_VERSION_ADOPTION_SQL = """
WITH p AS (
  SELECT CAST(created_at AS DATE) AS day, context_app_version, count(DISTINCT lower(anonymous_id)) AS users,
    count(*) AS events FROM mobile_events GROUP BY ALL
),
d AS (SELECT CAST(created_at AS DATE) AS day, count(DISTINCT lower(anonymous_id)) AS n FROM mobile_events GROUP BY ALL)
SELECT p.day, p.context_app_version, p.users, p.events, CASE WHEN d.n > 0 THEN p.users / d.n END AS user_share
FROM p JOIN d USING (day)
"""

OS_SHARE_BY_ZONE_SQL = """
SELECT business_zoned, context_os_name, count(DISTINCT lower(context_device_id)) AS devices, count(*) AS events,
  count(*) / sum(count(*)) OVER (PARTITION BY business_zoned) AS event_share
FROM mobile_events GROUP BY business_zoned, context_os_name
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(created_at AS DATE) AS day, count(*) AS rows,
  CAST(sum(CASE WHEN epoch_us(received_at) - epoch_us(created_at) > 3600000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows,
  sum(CASE WHEN epoch_us(received_at) - epoch_us(created_at) > 3600000000 THEN 1 ELSE 0 END) / count(*) AS late_share,
  max((epoch_us(received_at) - epoch_us(created_at)) / 1e6) AS max_delay_seconds
FROM mobile_events GROUP BY ALL
"""

CLOCK_SKEW_ROWS_SQL = """
SELECT anonymous_id, business_zoned, context_app_version, context_device_id, context_os_name, event_name,
  received_at, created_at, (epoch_us(created_at) - epoch_us(received_at)) / 1e6 AS skew_seconds
FROM mobile_events WHERE received_at < created_at
"""

DEDUPE_EVENTS_SQL = """
SELECT DISTINCT anonymous_id, business_zoned, context_app_version, context_device_id, context_os_name, event_name,
  received_at, created_at FROM mobile_events
"""

DUPLICATE_EVENTS_SQL = """
SELECT anonymous_id, business_zoned, context_app_version, context_device_id, context_os_name, event_name, created_at,
  count(*) AS copies, count(DISTINCT received_at) AS distinct_received,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM mobile_events GROUP BY ALL HAVING count(*) >= 2
"""

# Query name -> SQL, for the reports that SQL can state exactly.
REPORT_SQL = {
    "booking_sessions": BOOKING_SESSIONS_SQL,
    "clustered_booking_sessions": BOOKING_SESSIONS_SQL,
    "booking_timeline": BOOKING_TIMELINE_SQL,
    "session_summary": SESSION_SUMMARY_SQL,
    "booking_recovery": BOOKING_RECOVERY_SQL,
    "sessions_per_entity": SESSIONS_PER_ENTITY_SQL,
    "session_length_histogram": SESSION_LENGTH_HISTOGRAM_SQL,
    "session_length_histogram_by_zone": SESSION_LENGTH_HISTOGRAM_BY_ZONE_SQL,
    "booking_rate_by_app_version": BOOKING_RATE_BY_APP_VERSION_SQL,
    "booking_rate_by_os": BOOKING_RATE_BY_OS_SQL,
    "booking_rate_by_zone_day": BOOKING_RATE_BY_ZONE_DAY_SQL,
    "gap_threshold_sweep": GAP_THRESHOLD_SWEEP_SQL,
    "event_transitions": EVENT_TRANSITIONS_SQL,
    "booking_funnel": BOOKING_FUNNEL_SQL,
    "top_session_paths": TOP_SESSION_PATHS_SQL,
    "rating_after_ride": RATING_AFTER_RIDE_SQL,
    "open_conversion": OPEN_CONVERSION_SQL,
    "daily_rides": DAILY_RIDES_SQL,
    "time_to_book_by_zone": TIME_TO_BOOK_BY_ZONE_SQL,
    "ride_duration_by_zone_day": RIDE_DURATION_BY_ZONE_DAY_SQL,
    "user_daily_activity": USER_DAILY_ACTIVITY_SQL,
    "weekly_retention": WEEKLY_RETENTION_SQL,
    "first_booking_latency": FIRST_BOOKING_LATENCY_SQL,
    "top_entities": TOP_ENTITIES_SQL,
    "entity_case_variants": ENTITY_CASE_VARIANTS_SQL,
    "shared_devices": SHARED_DEVICES_SQL,
    "multi_device_users": MULTI_DEVICE_USERS_SQL,
    "identity_clusters": IDENTITY_CLUSTERS_SQL,
    "failed_start_rate": FAILED_START_RATE_SQL,
    "event_name_counts": EVENT_NAME_COUNTS_SQL,
    "hourly_event_counts": HOURLY_EVENT_COUNTS_SQL,
    "app_version_adoption": APP_VERSION_ADOPTION_SQL,
    "os_share_by_zone": OS_SHARE_BY_ZONE_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "clock_skew_rows": CLOCK_SKEW_ROWS_SQL,
    "dedupe_events": DEDUPE_EVENTS_SQL,
    "duplicate_events": DUPLICATE_EVENTS_SQL,
}
