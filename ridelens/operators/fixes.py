"""Correction and deletion requests applied to stored events.

A request names an event by install id, device id, event name and creation
time, compared exactly with NULL equal to NULL.  Requests are reduced to one
winner per key (latest ``issued_at``, then greatest ``fix_id``) with a
grouping, then joined to the stored rows.  The request table is small next to
the event table, so only the events that a request can match are joined; all
others stay where they are.  Results are new table versions; the input files
are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ridelens.functions.keys import encode_key
from ridelens.operators.key_filter import mark_matches
from ridelens.schema import EVENT_COLUMNS

FIX_KEY = ["anonymous_id", "context_device_id", "event_name", "created_at"]
UPDATED = ["business_zoned", "context_app_version", "context_os_name"]


def _key_cols(prefix: str = "") -> dict:
    # Non-NULL encodings so that NULL keys join as values.
    return {
        f"{prefix}k_user": encode_key(F.col("anonymous_id")),
        f"{prefix}k_device": encode_key(F.col("context_device_id")),
        f"{prefix}k_name": encode_key(F.col("event_name")),
        f"{prefix}k_time": F.col("created_at"),
    }


_JOIN_KEYS = ["k_user", "k_device", "k_name", "k_time"]


def winning_fixes(fixes: DataFrame, ops: tuple[str, ...] = ("update", "delete")) -> DataFrame:
    """One request per target key: the latest issued_at, ties by the greatest fix_id."""
    f = fixes.filter(F.col("op").isin(*ops)).withColumns(_key_cols())
    win = f.groupBy(*_JOIN_KEYS).agg(
        F.max_by(F.struct("fix_id", "op", *UPDATED), F.struct("issued_at", "fix_id")).alias("w")
    )
    return win.select(*_JOIN_KEYS, F.col("w.fix_id").alias("_fix_id"), F.col("w.op").alias("_op"),
                      *[F.col(f"w.{c}").alias(f"_new_{c}") for c in UPDATED])


def apply_fixes(events: DataFrame, fixes: DataFrame, ops: tuple[str, ...] = ("update", "delete")) -> DataFrame:
    """Stored rows after the winning request per key: delete drops them, update replaces three fields."""
    win = winning_fixes(fixes, ops)
    rows = mark_matches(events.select(*EVENT_COLUMNS), fixes.filter(F.col("op").isin(*ops)), FIX_KEY)
    x = rows.filter("_may_match").withColumns(_key_cols()).join(win, _JOIN_KEYS, "left")
    x = x.filter(F.col("_op").isNull() | (F.col("_op") != "delete"))
    upd = F.col("_op") == "update"
    changed = x.select(
        *[
            F.when(upd, F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c) if c in UPDATED else F.col(c)
            for c in EVENT_COLUMNS
        ]
    )
    return rows.filter("NOT _may_match").select(*EVENT_COLUMNS).unionByName(changed)


def fixed_rows(events: DataFrame, fixes: DataFrame) -> DataFrame:
    """Requests that decide with the stored rows that they match: ``op``, ``file`` of the rows and their number, ``rows``.

    A request that matches none has no file.  ``events`` must be read from
    files.  Only the key columns are read, and only for the time that the
    requests span.
    """
    win = winning_fixes(fixes)
    span = win.agg(F.min("k_time").alias("first"), F.max("k_time").alias("last")).first()
    near = events.filter(F.col("created_at").between(F.lit(span["first"]), F.lit(span["last"])))
    near = near.select(*FIX_KEY, F.col("_metadata.file_path").alias("file"))
    keys = mark_matches(near, fixes, FIX_KEY).filter("_may_match").withColumns(_key_cols())
    # Events are cut down to those with a request before they are grouped.
    hit = keys.join(win.select(*_JOIN_KEYS), _JOIN_KEYS, "left_semi").groupBy(*_JOIN_KEYS, "file").agg(F.count("*").alias("rows"))
    return win.join(hit, _JOIN_KEYS, "left").select("_fix_id", F.col("_op").alias("op"), "file", "rows")


def fix_counts(found: DataFrame) -> DataFrame:
    """Rows updated, rows deleted and deciding requests that matched no row (one row), given `fixed_rows`."""

    def total(op: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("op") == op, F.col("rows"))), F.lit(0))

    return found.agg(
        total("update").alias("rows_updated"),
        total("delete").alias("rows_deleted"),
        F.count_if(F.col("file").isNull()).alias("fixes_unmatched"),
    )
