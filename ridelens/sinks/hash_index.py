"""The row hashes of a stored table, kept by event day, so that a batch is matched without reading the table.

Equal rows have equal creation times, so a hash can only be stored under its own
row's day.  A batch reads the hashes of the days that it holds events of, and no
others, however long the table's history is.  Each load adds a folder of its own
and replaces it when it runs again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from ridelens.operators.key_filter import mark_matches

#: Hashes are stored as 16 bytes each, not as 32 hex digits.
SCHEMA = "digest binary, load_id string, day date"


def _digests(rows: DataFrame) -> DataFrame:
    return rows.select(F.unhex("col_hash").alias("digest"), F.to_date("created_at").alias("day"))


def add_hashes(rows: DataFrame, path: str, load_id: str) -> None:
    """Add the hashes of ``rows`` (``col_hash`` and ``created_at``) to the index at ``path`` as the load ``load_id``."""
    # Few files per day, and several for days with many rows.
    dealt = _digests(rows).hint("rebalance", "day")
    dealt.write.mode("overwrite").partitionBy("day").parquet(os.path.join(path, f"load_id={load_id}"))


def stored_days(spark: SparkSession, path: str, days: list, without_load: str | None = None) -> DataFrame:
    """The digests stored for ``days``, but for those of one load."""
    found = spark.read.schema(SCHEMA).option("basePath", path).parquet(path)
    return found.filter(F.col("day").isin(days) & ~F.col("load_id").eqNullSafe(F.lit(without_load)))


def known_hashes(batch: DataFrame, path: str, without_load: str | None = None) -> DataFrame:
    """The distinct ``col_hash`` of ``batch`` that the index at ``path`` holds; ``without_load`` leaves out one load."""
    own = _digests(batch).distinct()
    # As many as there are calendar days in the batch.
    days = [row.day for row in own.select("day").distinct().collect()]
    stored, own = stored_days(batch.sparkSession, path, days, without_load).select("digest"), own.select("digest")
    # Only hashes that may match are shuffled.  Those of the batch never are broadcast: over many batches, all would pass the driver.
    near = mark_matches(stored, own, ["digest"]).filter("_may_match")
    known = near.select("digest").join(own.hint("merge"), "digest", "left_semi").distinct()
    return known.select(F.lower(F.hex("digest")).alias("col_hash"))
