"""DuckDB SQL stating what the parsing, validation and loading jobs return.

Views are named after the tables.  Used to check the Spark jobs on sample tables.
"""

from ridelens.plans.maintenance_sql import APPLY_EVENT_FIXES_SQL, ROW_HASH_EXPR
from ridelens.plans.report_sql import SESSION_ROWS_CTE, session_rows_ctes
from ridelens.schema import NULL_TOKENS

_COLS = ("anonymous_id, business_zoned, context_app_version, context_device_id, context_os_name, event_name, "
         "received_at, created_at")
_FIELDS = ["anonymous_id", "business_zoned", "context_app_version", "context_device_id", "context_os_name",
           "event_name", "received_at", "created_at"]
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_LIMITS = {"anonymous_id": 36, "business_zoned": 7, "context_app_version": 6, "context_device_id": 36,
           "context_os_name": 7, "event_name": 51}
_TIME_RE = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?"


def _valid_time(c: str) -> str:
    return f"({c} IS NOT NULL AND regexp_full_match({c}, '{_TIME_RE}') AND TRY_CAST({c} AS TIMESTAMP) IS NOT NULL)"


_TOO_LONG = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in _LIMITS.items())
_REASON = (
    f"CASE WHEN field_count <> 8 THEN 'field_count' "
    f"WHEN NOT ({_valid_time('received_at')} AND {_valid_time('created_at')}) THEN 'bad_time' "
    f"WHEN {_TOO_LONG} THEN 'too_long' END"
)
_TYPED = ", ".join(f"CAST({c} AS TIMESTAMP) AS {c}" if c.endswith("_at") else c for c in _FIELDS)

# Export lines split into fields (header and empty lines dropped), values as written.
DELIMITED_CTE = """
WITH hdr AS (SELECT file_name, min(line_no) AS h FROM event_lines GROUP BY file_name),
raw AS (
  SELECT l.line_id, l.file_name, l.line_no, regexp_replace(l.line, '\\r$', '') AS t
  FROM event_lines l JOIN hdr USING (file_name) WHERE l.line_no <> hdr.h
),
split AS (
  SELECT line_id, file_name, line_no,
    list_transform(regexp_extract_all(';' || t, ';((?:[^;"]|"[^"]*(?:"|$))*)', 1),
      lambda f: CASE WHEN starts_with(f, '"') AND ends_with(f, '"') AND length(f) >= 2
                THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END) AS f
  FROM raw WHERE t <> ''
),
delimited AS (
  SELECT line_id, file_name, line_no,
    f[1] AS anonymous_id, f[2] AS business_zoned, f[3] AS context_app_version, f[4] AS context_device_id,
    f[5] AS context_os_name, f[6] AS event_name, f[7] AS received_at, f[8] AS created_at,
    CAST(len(f) AS INTEGER) AS field_count
  FROM split
),
normalized AS (
  SELECT line_id, file_name, line_no,
""" + ",\n".join(f"    CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in _FIELDS) + """,
    field_count
  FROM delimited
),
checked AS (SELECT *, """ + _REASON + """ AS reason FROM normalized),
accepted AS (SELECT line_id, file_name, """ + _TYPED + """ FROM checked WHERE reason IS NULL),
hashed AS (SELECT *, """ + ROW_HASH_EXPR + """ AS col_hash FROM accepted),
stored AS (SELECT """ + ROW_HASH_EXPR + """ AS col_hash FROM mobile_events)
"""

_LINE_COLS = "line_id, file_name, " + ", ".join(_FIELDS) + ", field_count"

READ_DELIMITED_SQL = DELIMITED_CTE + f"SELECT {_LINE_COLS} FROM delimited"
NORMALIZE_NULLS_SQL = DELIMITED_CTE + f"SELECT {_LINE_COLS} FROM normalized"
CONFORM_SQL = DELIMITED_CTE + f"SELECT line_id, {_COLS} FROM accepted"
CONFORM_REJECTS_SQL = DELIMITED_CTE + "SELECT line_id, file_name, line_no, reason FROM checked WHERE reason IS NOT NULL"
LOAD_EVENT_FILE_SQL = DELIMITED_CTE + f"SELECT {_COLS}, col_hash, line_id FROM hashed"
NEW_ROWS_SQL = DELIMITED_CTE + f"SELECT line_id, {_COLS}, col_hash FROM hashed WHERE col_hash NOT IN (SELECT col_hash FROM stored)"
INCREMENTAL_LOAD_SQL = DELIMITED_CTE + f"""
SELECT DISTINCT {_COLS}, col_hash FROM hashed WHERE col_hash NOT IN (SELECT col_hash FROM stored)
"""
LOAD_RECONCILIATION_SQL = DELIMITED_CTE + """,
per_file AS (SELECT file_name, count(*) AS lines FROM event_lines GROUP BY file_name),
acc AS (
  SELECT file_name, count(*) AS accepted,
    CAST(sum(CASE WHEN col_hash IN (SELECT col_hash FROM stored) THEN 1 ELSE 0 END) AS BIGINT) AS already_stored,
    count(DISTINCT CASE WHEN col_hash NOT IN (SELECT col_hash FROM stored) THEN col_hash END) AS new_hashes
  FROM hashed GROUP BY file_name
),
rej AS (SELECT file_name, count(*) AS rejected FROM checked WHERE reason IS NOT NULL GROUP BY file_name)
SELECT p.file_name, p.lines, coalesce(a.accepted, 0) + coalesce(r.rejected, 0) AS data_lines,
  coalesce(a.accepted, 0) AS accepted, coalesce(r.rejected, 0) AS rejected,
  coalesce(a.already_stored, 0) AS already_stored, coalesce(a.new_hashes, 0) AS new_hashes
FROM per_file p LEFT JOIN acc a USING (file_name) LEFT JOIN rej r USING (file_name)
"""

# Zero-based, half-open spans of the legacy fixed-width files.
_SPANS = [(0, 36), (36, 43), (43, 49), (49, 85), (85, 92), (92, 143), (143, 169), (169, 195)]


def _cut(start: int, end: int) -> str:
    piece = f"trim(substring(line, {start + 1}, {end - start}), ' \t')"
    return f"CASE WHEN {piece} = '' THEN NULL ELSE {piece} END"


FIXED_CTE = """
WITH fx_cut AS (
  SELECT line_id, source_file, line_no,
""" + ",\n".join(f"    {_cut(s, e)} AS {c}" for c, (s, e) in zip(_FIELDS, _SPANS)) + """
  FROM fixed_lines WHERE NOT regexp_full_match(line, '\\s*')
),
fx_normalized AS (
  SELECT line_id, source_file, line_no,
""" + ",\n".join(f"    CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in _FIELDS) + """,
    8 AS field_count
  FROM fx_cut
),
fx_checked AS (SELECT *, """ + _REASON + """ AS reason FROM fx_normalized),
fx_accepted AS (SELECT line_id, """ + _TYPED + """ FROM fx_checked WHERE reason IS NULL)
"""

READ_FIXED_WIDTH_SQL = FIXED_CTE + "SELECT line_id, source_file, line_no, " + ", ".join(_FIELDS) + " FROM fx_cut"
LOAD_FIXED_WIDTH_FILE_SQL = FIXED_CTE + f"SELECT {_COLS}, {ROW_HASH_EXPR} AS col_hash, line_id FROM fx_accepted"

WRITE_CLUSTERED_SQL = f"SELECT {_COLS}, {ROW_HASH_EXPR} AS col_hash, CAST(created_at AS DATE) AS event_date FROM mobile_events"

EXPORT_CSV_SQL = f"""
SELECT row_number() OVER (ORDER BY created_at, received_at, anonymous_id NULLS FIRST, business_zoned NULLS FIRST,
  context_app_version NULLS FIRST, context_device_id NULLS FIRST, context_os_name NULLS FIRST,
  event_name NULLS FIRST) - 1 AS row_index, {_COLS}
FROM mobile_events
"""

DAILY_ZONE_REPORT_SQL = SESSION_ROWS_CTE + """,
r AS (
  SELECT business_zoned, CAST(created_at AS DATE) AS day, count(*) AS events,
    count(DISTINCT lower(anonymous_id)) AS users,
    CAST(sum(CASE WHEN event_name = 'Ride Started - Successful' THEN 1 ELSE 0 END) AS BIGINT) AS rides_started,
    CAST(sum(CASE WHEN event_name = 'Ride Started - Failed' THEN 1 ELSE 0 END) AS BIGINT) AS rides_failed
  FROM mobile_events GROUP BY ALL
),
s AS (
  SELECT first_zone AS business_zoned, CAST(session_start AS DATE) AS day, count(*) AS sessions,
    CAST(sum(CASE WHEN booked = 'Y' THEN 1 ELSE 0 END) AS BIGINT) AS booked_sessions
  FROM sessions GROUP BY ALL
)
SELECT coalesce(r.business_zoned, s.business_zoned) AS business_zoned, coalesce(r.day, s.day) AS day,
  coalesce(r.events, 0) AS events, coalesce(r.users, 0) AS users, coalesce(s.sessions, 0) AS sessions,
  coalesce(s.booked_sessions, 0) AS booked_sessions, coalesce(r.rides_started, 0) AS rides_started,
  coalesce(r.rides_failed, 0) AS rides_failed
FROM r FULL JOIN s ON r.business_zoned IS NOT DISTINCT FROM s.business_zoned AND r.day = s.day
"""

# Stored rows plus the new distinct rows of the export lines, and the entities those touch.
_WITH_NEW = DELIMITED_CTE + f""",
newrows AS (SELECT DISTINCT {_COLS} FROM hashed WHERE col_hash NOT IN (SELECT col_hash FROM stored)),
all_events AS (SELECT {_COLS} FROM mobile_events UNION ALL SELECT {_COLS} FROM newrows),
touched AS (SELECT DISTINCT lower(anonymous_id) AS a, lower(context_device_id) AS d FROM newrows),
""" + session_rows_ctes("all_events")

INCREMENTAL_SESSIONS_SQL = _WITH_NEW + """
SELECT l.anonymous_id, l.business_zoned, l.context_app_version, l.context_device_id, l.context_os_name, l.event_name,
  l.received_at, l.created_at, l.minute_diff_between_events, l.running_ride_count, l.sess_count, l.succesful_booking
FROM labelled l JOIN touched t ON l.anonymous_key IS NOT DISTINCT FROM t.a AND l.device_key IS NOT DISTINCT FROM t.d
"""

SESSION_TABLE_UPSERT_SQL = _WITH_NEW + """
SELECT anonymous_key, device_key, sess_count, session_start, session_end, event_count, booked FROM sessions
"""

# Query name -> SQL.
LOAD_SQL = {
    "incremental_sessions": INCREMENTAL_SESSIONS_SQL,
    "session_table_upsert": SESSION_TABLE_UPSERT_SQL,
    "read_delimited": READ_DELIMITED_SQL,
    "normalize_nulls": NORMALIZE_NULLS_SQL,
    "conform": CONFORM_SQL,
    "conform_rejects": CONFORM_REJECTS_SQL,
    "load_event_file": LOAD_EVENT_FILE_SQL,
    "new_rows": NEW_ROWS_SQL,
    "incremental_load": INCREMENTAL_LOAD_SQL,
    "load_reconciliation": LOAD_RECONCILIATION_SQL,
    "read_fixed_width": READ_FIXED_WIDTH_SQL,
    "load_fixed_width_file": LOAD_FIXED_WIDTH_FILE_SQL,
    "write_clustered": WRITE_CLUSTERED_SQL,
    "export_csv": EXPORT_CSV_SQL,
    "daily_zone_report": DAILY_ZONE_REPORT_SQL,
}


def _json_time(path: str) -> str:
    return f"regexp_replace(replace(json_extract_string(e, '{path}'), 'T', ' '), 'Z$', '')"


# Latest response per request, its body without leading white space, and why it cannot be decoded.
PAYLOAD_CTE = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY fetched_at DESC, body DESC) AS r FROM api_responses
  ) WHERE r = 1
),
classified AS (
  SELECT *, regexp_replace(body, '^\\s+', '') AS b FROM latest
),
reasoned AS (
  SELECT *,
    CASE WHEN status <> 200 THEN 'status'
         WHEN b = '' THEN 'empty'
         WHEN left(b, 1) IN ('{', '[') AND NOT json_valid(b) THEN 'bad_json'
         WHEN left(b, 1) NOT IN ('{', '[') AND coalesce(content_type, '') NOT IN ('text/csv', 'text/plain')
           THEN 'unknown_format' END AS reason
  FROM classified
),
ok AS (SELECT * FROM reasoned WHERE reason IS NULL),
json_elems AS (
  SELECT request_id, unnest(from_json(json_extract(b, '$.batch'), '["JSON"]')) AS e FROM ok
  WHERE left(b, 1) = '{' AND list_contains(json_keys(b), 'batch')
  UNION ALL
  SELECT request_id, CAST(b AS JSON) AS e FROM ok WHERE left(b, 1) = '{' AND NOT list_contains(json_keys(b), 'batch')
  UNION ALL
  SELECT request_id, unnest(from_json(b, '["JSON"]')) AS e FROM ok WHERE left(b, 1) = '['
),
json_rows AS (
  SELECT request_id,
    json_extract_string(e, '$.anonymousId') AS anonymous_id,
    json_extract_string(e, '$.properties.business_zone') AS business_zoned,
    json_extract_string(e, '$.context.app.version') AS context_app_version,
    json_extract_string(e, '$.context.device.id') AS context_device_id,
    json_extract_string(e, '$.context.os.name') AS context_os_name,
    json_extract_string(e, '$.event') AS event_name,
    """ + _json_time("$.receivedAt") + """ AS received_at,
    """ + _json_time("$.createdAt") + """ AS created_at,
    8 AS field_count
  FROM json_elems
),
text_lines AS (
  SELECT request_id, content_type, generate_subscripts(string_split(t, chr(10)), 1) AS pos,
    unnest(string_split(t, chr(10))) AS line
  FROM (SELECT *, CASE WHEN content_type = 'text/plain' THEN body ELSE b END AS t FROM ok)
  WHERE left(b, 1) NOT IN ('{', '[')
),
csv_split AS (
  SELECT request_id,
    list_transform(regexp_extract_all(';' || regexp_replace(line, '\\r$', ''), ';((?:[^;"]|"[^"]*(?:"|$))*)', 1),
      lambda f: CASE WHEN starts_with(f, '"') AND ends_with(f, '"') AND length(f) >= 2
                THEN replace(substring(f, 2, length(f) - 2), '""', '"') ELSE f END) AS f
  FROM text_lines WHERE content_type = 'text/csv' AND pos > 1 AND regexp_replace(line, '\\r$', '') <> ''
),
csv_rows AS (
  SELECT request_id, f[1] AS anonymous_id, f[2] AS business_zoned, f[3] AS context_app_version,
    f[4] AS context_device_id, f[5] AS context_os_name, f[6] AS event_name, f[7] AS received_at, f[8] AS created_at,
    CAST(len(f) AS INTEGER) AS field_count
  FROM csv_split
),
fixed_rows AS (
  SELECT request_id,
""" + ",\n".join(f"    {_cut(s, e)} AS {c}" for c, (s, e) in zip(_FIELDS, _SPANS)) + """,
    8 AS field_count
  FROM text_lines WHERE content_type = 'text/plain' AND NOT regexp_full_match(line, '\\s*')
),
text_rows AS (
  SELECT request_id,
""" + ",\n".join(f"    CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in _FIELDS) + """,
    field_count
  FROM (SELECT * FROM csv_rows UNION ALL SELECT * FROM fixed_rows)
),
decoded AS (SELECT * FROM json_rows UNION ALL SELECT * FROM text_rows),
api_checked AS (SELECT *, """ + _REASON + """ AS reason FROM decoded),
api_accepted AS (SELECT request_id, """ + _TYPED + """ FROM api_checked WHERE reason IS NULL)
"""

DECODE_PAYLOADS_SQL = PAYLOAD_CTE + "SELECT request_id, " + ", ".join(_FIELDS) + " FROM decoded"
PAYLOAD_QUARANTINE_SQL = PAYLOAD_CTE + "SELECT request_id, status, fetched_at, reason FROM reasoned WHERE reason IS NOT NULL"
LOAD_API_PAYLOADS_SQL = PAYLOAD_CTE + f"SELECT {_COLS}, {ROW_HASH_EXPR} AS col_hash, request_id FROM api_accepted"

LOAD_SQL.update(
    {
        "decode_payloads": DECODE_PAYLOADS_SQL,
        "payload_quarantine": PAYLOAD_QUARANTINE_SQL,
        "load_api_payloads": LOAD_API_PAYLOADS_SQL,
    }
)


def _strip_with(cte: str) -> str:
    return cte.strip()[len("WITH "):]


_ROW_STRUCT = "{" + ", ".join(f"'{c}': {c}" for c in _FIELDS) + "}"
_EVERY_ROW = (
    DELIMITED_CTE.rstrip() + ",\n" + _strip_with(FIXED_CTE) + ",\n" + _strip_with(PAYLOAD_CTE) + f""",
every AS (
  SELECT {_COLS}, {ROW_HASH_EXPR} AS col_hash, 'stored' AS src FROM mobile_events
  UNION ALL SELECT {_COLS}, col_hash, 'export' FROM hashed
  UNION ALL SELECT {_COLS}, {ROW_HASH_EXPR}, 'legacy' FROM fx_accepted
  UNION ALL SELECT {_COLS}, {ROW_HASH_EXPR}, 'api' FROM api_accepted
)
"""
)
_ALL_ROWS = _EVERY_ROW + f"""
SELECT arg_min_null({_ROW_STRUCT}, col_hash) AS r, col_hash, list_sort(list(DISTINCT src)) AS sources
FROM every GROUP BY col_hash
"""
LOAD_ALL_SOURCES_SQL = "SELECT " + ", ".join(f"r.{c} AS {c}" for c in _FIELDS) + ", col_hash, sources FROM (" + _ALL_ROWS + ")"

LOAD_SQL["load_all_sources"] = LOAD_ALL_SOURCES_SQL

MERGE_EVENT_COPIES_SQL = _EVERY_ROW + """
SELECT lower(anonymous_id) AS anonymous_key, lower(context_device_id) AS device_key, trim(event_name, ' ') AS event_name,
  date_trunc('millisecond', created_at) AS created_at,
""" + "".join(
    f"  first({c} ORDER BY list_position(['stored', 'export', 'legacy', 'api'], src), received_at, {c})"
    f" FILTER (WHERE {c} IS NOT NULL) AS {c},\n"
    for c in ("received_at", "business_zoned", "context_app_version", "context_os_name")
) + """  count(*) AS copies, list_sort(list(DISTINCT src)) AS sources
FROM every GROUP BY ALL
"""

# The enlarged event table after all fixes, and its sessions.
NIGHTLY_REFRESH_SQL = (
    DELIMITED_CTE.rstrip() + f""",
newrows AS (SELECT DISTINCT {_COLS} FROM hashed WHERE col_hash NOT IN (SELECT col_hash FROM stored)),
all_events AS (SELECT {_COLS} FROM mobile_events UNION ALL SELECT {_COLS} FROM newrows),
fixed AS ({APPLY_EVENT_FIXES_SQL.replace("FROM mobile_events e", "FROM all_events e")}),
""" + session_rows_ctes("fixed") + """
SELECT anonymous_key, device_key, sess_count, session_start, session_end, event_count, booked FROM sessions
"""
)

LOAD_SQL |= {"merge_event_copies": MERGE_EVENT_COPIES_SQL, "nightly_refresh": NIGHTLY_REFRESH_SQL}

API_EVENT_DETAILS_SQL = PAYLOAD_CTE + """,
details AS (
  SELECT request_id, json_extract_string(b, '$.sentAt') AS sent_at, TRY_CAST(json_extract(b, '$.page') AS BIGINT) AS page,
    unnest(from_json(json_extract(b, '$.batch'), '["JSON"]')) AS e
  FROM ok WHERE left(b, 1) = '{' AND list_contains(json_keys(b), 'batch')
  UNION ALL
  SELECT request_id, NULL, NULL, CAST(b AS JSON) FROM ok WHERE left(b, 1) = '{' AND NOT list_contains(json_keys(b), 'batch')
  UNION ALL
  SELECT request_id, NULL, NULL, unnest(from_json(b, '["JSON"]')) FROM ok WHERE left(b, 1) = '['
)
SELECT request_id, sent_at AS "sentAt", page,
  json_extract_string(e, '$.anonymousId') AS "anonymousId",
  json_extract_string(e, '$.event') AS "event",
  json_extract_string(e, '$.context.app.version') AS "context.app.version",
  json_extract_string(e, '$.context.device.id') AS "context.device.id",
  json_extract_string(e, '$.context.os.name') AS "context.os.name",
  json_extract_string(e, '$.context.locale') AS "context.locale",
  json_extract_string(e, '$.properties.business_zone') AS "properties.business_zone",
  json_extract_string(e, '$.properties.vehicle_id') AS "properties.vehicle_id",
  TRY_CAST(json_extract(e, '$.properties.battery_level') AS DOUBLE) AS "properties.battery_level",
  from_json(json_extract(e, '$.properties.tags'), '["VARCHAR"]') AS "properties.tags",
  json_extract_string(e, '$.receivedAt') AS "receivedAt",
  json_extract_string(e, '$.createdAt') AS "createdAt"
FROM details
"""

LOAD_SQL["api_event_details"] = API_EVENT_DETAILS_SQL
