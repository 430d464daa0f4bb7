"""DuckDB SQL stating what the hashing and table-maintenance jobs return.

Views are named after the tables.  Used to check the Spark jobs on sample tables.
"""


def _field(col: str) -> str:
    text = f"CAST({col} AS VARCHAR)"
    return (
        f"CASE WHEN {col} IS NULL THEN '' "
        f"WHEN {text} = '' OR regexp_matches({text}, '[\\s,()\"\\\\]') "
        f"THEN '\"' || replace(replace({text}, '\\', '\\\\'), '\"', '\"\"') || '\"' "
        f"ELSE {text} END"
    )


# MD5 of the record text over the hash fields (device id twice).
ROW_HASH_EXPR = "md5('(' || " + " || ',' || ".join(
    _field(c)
    for c in [
        "anonymous_id", "business_zoned", "context_app_version", "context_device_id", "context_device_id",
        "context_os_name", "event_name", "received_at", "created_at",
    ]
) + " || ')')"

_COLS = ("anonymous_id, business_zoned, context_app_version, context_device_id, context_os_name, event_name, "
         "received_at, created_at")

ROW_HASH_SQL = f"SELECT {_COLS}, {ROW_HASH_EXPR} AS col_hash FROM mobile_events"

DROP_COLUMNS_SQL = """
SELECT anonymous_id, business_zoned, context_app_version, context_device_id, context_os_name, event_name, created_at
FROM mobile_events
"""

_WINNERS = """
WITH w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY anonymous_id, context_device_id, event_name, created_at
                                 ORDER BY issued_at DESC, fix_id DESC) AS r
    FROM event_fixes WHERE op IN ({ops})
  ) WHERE r = 1
)
SELECT e.anonymous_id,
  CASE WHEN w.op = 'update' THEN w.business_zoned ELSE e.business_zoned END AS business_zoned,
  CASE WHEN w.op = 'update' THEN w.context_app_version ELSE e.context_app_version END AS context_app_version,
  e.context_device_id,
  CASE WHEN w.op = 'update' THEN w.context_os_name ELSE e.context_os_name END AS context_os_name,
  e.event_name, e.received_at, e.created_at
FROM mobile_events e LEFT JOIN w
  ON e.anonymous_id IS NOT DISTINCT FROM w.anonymous_id AND e.context_device_id IS NOT DISTINCT FROM w.context_device_id
  AND e.event_name IS NOT DISTINCT FROM w.event_name AND e.created_at = w.created_at
WHERE w.op IS NULL OR w.op <> 'delete'
"""

UPDATE_ROWS_SQL = _WINNERS.format(ops="'update'")
DELETE_ROWS_SQL = _WINNERS.format(ops="'delete'")
APPLY_EVENT_FIXES_SQL = _WINNERS.format(ops="'update', 'delete'")

STREAM_DEDUPE_SQL = f"SELECT DISTINCT {_COLS}, {ROW_HASH_EXPR} AS col_hash FROM mobile_events"

STREAM_BOOKING_COUNTS_SQL = """
SELECT business_zoned, date_trunc('hour', created_at) AS window_start, count(*) AS events,
  CAST(sum(CASE WHEN contains(event_name, 'Ride Started') OR contains(event_name, 'Ride Done')
    OR contains(event_name, 'Rating Screen') THEN 1 ELSE 0 END) AS BIGINT) AS booking_events
FROM mobile_events GROUP BY ALL
"""

# Query name -> SQL.
MAINTENANCE_SQL = {
    "row_hash": ROW_HASH_SQL,
    "hash_backfill": ROW_HASH_SQL,
    "load_parquet_events": ROW_HASH_SQL,
    "drop_columns": DROP_COLUMNS_SQL,
    "update_rows": UPDATE_ROWS_SQL,
    "delete_rows": DELETE_ROWS_SQL,
    "apply_event_fixes": APPLY_EVENT_FIXES_SQL,
    "run_sql_scripts": ROW_HASH_SQL,
    "adhoc_sql": """
SELECT business_zoned, event_name, count(*) AS events, count(DISTINCT lower(anonymous_id)) AS users
FROM mobile_events GROUP BY business_zoned, event_name
""",
}
