"""Stored summaries of every entity's time slices, from which its sessions are kept up to date.

A slice is a few minutes of one entity's events, shorter than the gap that ends a
session, reduced to its first and last time, number of rows and booking flag.
Summaries of the same slice can be merged, so new events, however late, only add
the summaries of the slices that they fall into.  Sessions are put together from
slices alone: an entity has at most 144 of them a day, no matter how many events.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ridelens.functions.keys import DEVICE_KEY, ENC_DEVICE, ENC_USER, USER_KEY, encoded_keys, entity_keys
from ridelens.functions.timeutil import time_chunk
from ridelens.operators.key_filter import mark_matches
from ridelens.operators.sessions import CHUNK, merge_slices, slice_seconds, slice_totals
from ridelens.operators.summaries import sessions_of_slices
from ridelens.schema import SESSION_GAP_MINUTES

SCHEMA = (
    f"{USER_KEY} string, {DEVICE_KEY} string, {CHUNK} long, c_start timestamp_ntz, c_end timestamp_ntz, "
    "c_rows long, c_book int, load_id string"
)


def add_slices(events: DataFrame, path: str, load_id: str) -> None:
    """Add the slices of ``events`` to the table at ``path``; the same ``load_id`` again replaces what it added."""
    rows = entity_keys(events).withColumn(CHUNK, time_chunk(F.col("created_at"), slice_seconds(SESSION_GAP_MINUTES)))
    totals = slice_totals(rows, [USER_KEY, DEVICE_KEY], "created_at")
    totals.write.mode("overwrite").parquet(os.path.join(path, f"load_id={load_id}"))


def read_slices(spark: SparkSession, path: str, load_id: str | None = None) -> DataFrame:
    """All slices, or those that one load added to."""
    found = spark.read.schema(SCHEMA).option("basePath", path).parquet(path)
    return found if load_id is None else found.filter(F.col("load_id") == load_id)


def sessions_from(slices: DataFrame) -> DataFrame:
    """The session summary that follows from ``slices``, of which several may be parts of the same one."""
    return sessions_of_slices(merge_slices(slices, [USER_KEY, DEVICE_KEY]))


def replace_touched_sessions(sessions: DataFrame, path: str, load_id: str) -> DataFrame:
    """``sessions`` with those of every entity that the load ``load_id`` touched put together anew; no event is read."""
    slices = read_slices(sessions.sparkSession, path)
    keys = [ENC_USER, ENC_DEVICE]
    touched = encoded_keys(slices.filter(F.col("load_id") == load_id)).select(*keys).distinct()
    # Only rows of entities that may be touched are shuffled.
    near = mark_matches(encoded_keys(slices), touched, keys).filter("_may_match")
    fresh = sessions_from(near.join(touched, keys, "left_semi"))
    marked = mark_matches(encoded_keys(sessions), touched, keys)
    kept = marked.filter("_may_match").join(touched, keys, "left_anti").select(*sessions.columns)
    kept = kept.unionByName(marked.filter("NOT _may_match").select(*sessions.columns))
    return kept.unionByName(fresh.select(*sessions.columns))
