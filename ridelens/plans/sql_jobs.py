"""SQL entry points: ad hoc statements and multi-statement scripts run by Spark SQL.

Statements run on Spark SQL (not a server); tables are temporary views over
DataFrames or Parquet tables at paths.  Scripts are ``BEGIN ... END`` blocks
with ``${name}`` placeholders filled from keyword arguments.
"""

from __future__ import annotations

import os
import string
import uuid

from pyspark.sql import DataFrame, SparkSession

from ridelens.runtime import new_run_dir
from ridelens.sources.parquet import read_table, table_path

SCRIPT_DIR = os.path.join(os.path.dirname(__file__), "scripts")
PROJECT_TABLES = ("mobile_events", "event_lines", "fixed_lines", "api_responses", "event_fixes")

# A typical ad hoc question: events and distinct users per city and event name.
DEFAULT_ADHOC_SQL = """
SELECT business_zoned, event_name, count(*) AS events, count(DISTINCT lower(anonymous_id)) AS users
FROM mobile_events
GROUP BY business_zoned, event_name
"""


def query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run one SQL statement over DataFrames registered under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def _sql_field(col: str) -> str:
    # Same rule as ridelens.functions.hashing.record_field, in Spark SQL text.
    text = f"CAST({col} AS STRING)"
    triggers = "' \\t\\n\\u000B\\u000C\\r,()\"\\\\'"
    return (
        f"CASE WHEN {col} IS NULL THEN '' "
        f"WHEN {text} = '' OR length(translate({text}, {triggers}, '')) <> length({text}) "
        f"THEN concat('\"', replace(replace({text}, '\\\\', '\\\\\\\\'), '\"', '\"\"'), '\"') "
        f"ELSE {text} END"
    )


def row_hash_function_sql(name: str) -> str:
    """DDL of a temporary SQL function computing the row hash of the eight event columns."""
    args = ["anonymous_id", "business_zoned", "context_app_version", "context_device_id", "context_os_name",
            "event_name", "received_at", "created_at"]
    fields = ["anonymous_id", "business_zoned", "context_app_version", "context_device_id", "context_device_id",
              "context_os_name", "event_name", "received_at", "created_at"]
    sig = ", ".join(f"{a} {'TIMESTAMP_NTZ' if a.endswith('_at') else 'STRING'}" for a in args)
    body = "md5(concat('(', " + ", ',', ".join(_sql_field(f) for f in fields) + ", ')'))"
    return f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({sig}) RETURNS STRING RETURN {body}"


def run_script(spark: SparkSession, text: str, **params: object) -> DataFrame:
    """Run a ``BEGIN ... END`` script after filling its ``${name}`` placeholders."""
    return spark.sql(string.Template(text).substitute({k: str(v) for k, v in params.items()}))


def read_script(name: str) -> str:
    with open(os.path.join(SCRIPT_DIR, name), encoding="utf-8") as f:
        return f.read()


def adhoc_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Register the event tables of ``folder`` as views and run the default ad hoc statement."""
    tables = {t: read_table(spark, folder, t) for t in PROJECT_TABLES if os.path.exists(table_path(folder, t))
              or "://" in folder}
    return query(spark, DEFAULT_ADHOC_SQL, **tables)


def run_sql_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Create the event table, load the stored events, add and fill the hash, build the lookup layout."""
    run = new_run_dir(spark, "run_sql_scripts")
    tag = uuid.uuid4().hex[:12]
    names = {"events": f"rl_events_{tag}", "hashed": f"rl_events_hashed_{tag}", "lookup": f"rl_events_lookup_{tag}"}
    fn = f"rl_row_hash_{tag}"
    spark.sql(row_hash_function_sql(fn))
    source = f"rl_source_{tag}"
    read_table(spark, folder, "mobile_events").createOrReplaceTempView(source)
    buckets = spark.conf.get("spark.sql.shuffle.partitions")
    params = dict(
        names,
        events_path=f"{run}/events",
        hashed_path=f"{run}/hashed",
        lookup_path=f"{run}/lookup",
        source=source,
        row_hash=fn,
        buckets=buckets,
    )
    for script in ("pre_load.sql", "load.sql", "post_load.sql"):
        run_script(spark, read_script(script), **params)
    return spark.table(names["lookup"])
