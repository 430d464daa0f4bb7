"""Keep the event table in step with the export API: fetch, decode, and append what is not stored yet.

All state lies in one folder, so a run that stopped is simply started again:

* ``answers``: what was fetched, a part of the requests at a time, each committed as it is complete;
* ``loaded``: the loads whose answers have been appended;
* ``events``: the appended rows;
* ``quarantine``: undecodable bodies and refused events, per run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ridelens.functions.keys import encode_key
from ridelens.plans.load_jobs import HASHED, copy_key, load_api_bodies
from ridelens.schema import EVENT_COLUMNS
from ridelens.sinks import tables
from ridelens.sources.http import RESPONSE_SCHEMA, Transport, fetch_responses, urllib_transport

ANSWERS = T.StructType([*RESPONSE_SCHEMA.fields, T.StructField("fetched_at", T.TimestampNTZType())])
LOADED = T.StructType([T.StructField("answers_id", T.StringType())])


def answered_requests(spark: SparkSession, state: str) -> DataFrame:
    """Answers fetched so far, with the id of the part they came in; failed attempts are left out."""
    table = tables.read_appended(spark, f"{state}/answers", [*ANSWERS.fieldNames(), "load_id"], ANSWERS)
    return table.filter(F.col("status").isNotNull() & (F.col("status") != 429) & (F.col("status") < 500))


def fetch_pending(requests: DataFrame, state: str, transport: Transport, retries: int, backoff: float, parts: int) -> None:
    """Fetch the requests that have no answer yet; a stop loses only the part being fetched."""
    spark = requests.sparkSession
    part = F.pmod(F.xxhash64("request_id"), F.lit(parts))
    for number in range(parts):
        answered = answered_requests(spark, state).select("request_id")
        pending = requests.filter(part == number).join(answered, "request_id", "left_anti")
        fetched = fetch_responses(pending, transport, retries, backoff)
        tables.append(fetched.withColumn("fetched_at", F.localtimestamp()), f"{state}/answers")


def without_copies(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """One row per event of ``rows`` that has no copy in ``stored``: the one received first, then that of the smallest hash.

    Only stored events of the time that ``rows`` span are read.
    """
    keys = {f"_{name}": column for name, column in copy_key().items()}
    first = rows.groupBy(*[column.alias(name) for name, column in keys.items()]).agg(
        F.min_by(F.struct(*HASHED), F.struct("received_at", "col_hash")).alias("row")
    )
    span = rows.agg(F.min("created_at").alias("first"), F.max("created_at").alias("last")).first()
    if span["first"] is None:
        return rows.select(*HASHED).limit(0)
    # Copies may differ within a millisecond.
    margin = F.make_dt_interval(secs=F.lit(1))
    near = stored.filter(F.col("created_at").between(F.lit(span["first"]) - margin, F.lit(span["last"]) + margin))
    names = ["_anonymous_key", "_device_key", "_event_name"]

    def joinable(df: DataFrame) -> DataFrame:
        return df.withColumns({name: encode_key(F.col(name)) for name in names})

    known = joinable(near.select(*[column.alias(name) for name, column in keys.items()]))
    return joinable(first).join(known, [*names, "_created_at"], "left_anti").select("row.*")


def sync_events(requests: DataFrame, stored: DataFrame, state: str, transport: Transport = urllib_transport,
                retries: int = 3, backoff: float = 0.5, parts: int = 4) -> DataFrame:
    """Fetch ``requests`` (``request_id``, ``url`` and what the transport needs) and append the events that ``stored`` lacks.

    Returns all events appended under ``state`` so far.  Requests without an
    answer after ``retries`` more attempts are left for the next run; answered
    ones are never fetched again.  Events are stored once, however often they
    are delivered and whenever a run stops.
    """
    spark = requests.sparkSession
    tables.ensure_table(spark, f"{state}/answers", ANSWERS)
    tables.ensure_table(spark, f"{state}/loaded", LOADED)
    tables.ensure_table(spark, f"{state}/events")
    fetch_pending(requests, state, transport, retries, backoff, parts)
    done = tables.read_appended(spark, f"{state}/loaded", schema=LOADED)
    new = answered_requests(spark, state).join(done, F.col("load_id") == F.col("answers_id"), "left_anti")
    run = uuid.uuid4().hex
    result = load_api_bodies(new.drop("load_id"), f"{state}/decoded/{run}", f"{state}/quarantine/{run}")
    tables.write_counts(spark, result.counts, f"{state}/counts/{run}")
    everything = stored.select(*EVENT_COLUMNS).unionByName(tables.read_appended(spark, f"{state}/events", EVENT_COLUMNS))
    loaded = tables.write_version(new.select(F.col("load_id").alias("answers_id")).distinct(), f"{state}/loading/{run}")
    tables.append(without_copies(result.accepted, everything), f"{state}/events")
    # A stop before this line makes the next run decode these answers again; it finds their events stored.
    tables.append(loaded, f"{state}/loaded")
    return tables.read_appended(spark, f"{state}/events")
