"""Sessions of a table whose files are bucketed by entity, without shuffling its rows.

The buckets already bring an entity's rows together, so windows per entity read
them where they are.  One task then holds all of an entity's rows, which is fine
for all but the busiest.  Entities with more than a thousandth of the rows are
fewer than a thousand, whatever the table's size; theirs are labelled by
`sessionize`, which deals them out by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from ridelens.functions.keys import DEVICE_KEY, USER_KEY, entity_order
from ridelens.functions.text import matches_any
from ridelens.functions.timeutil import gap_minute
from ridelens.operators.sessions import sessionize
from ridelens.schema import BOOKING_SUBSTRINGS, EVENT_COLUMNS, RIDE_DONE_SUBSTRING, SESSION_GAP_MINUTES

#: An entity counts as busy once it holds more than one row in so many.
BUSY_SHARE = 1000
LABELS = ["minute_diff_between_events", "running_ride_count", "sess_count", "succesful_booking"]


def busy_entities(table: DataFrame, share: int = BUSY_SHARE) -> DataFrame:
    """Keys of the entities with more than one in ``share`` rows: fewer than ``share`` of them."""
    least = table.count() / share
    keys = T.StructType([table.schema[USER_KEY], table.schema[DEVICE_KEY]])
    found = table.groupBy(USER_KEY, DEVICE_KEY).count().filter(F.col("count") > least)
    return table.sparkSession.createDataFrame(found.select(USER_KEY, DEVICE_KEY).collect(), keys)


def label_in_place(rows: DataFrame, gap_minutes: int) -> DataFrame:
    """Label rows by windows over whole entities, which use the partitioning that the rows have."""
    entity = Window.partitionBy(USER_KEY, DEVICE_KEY).orderBy(*entity_order(rows))
    so_far = entity.rowsBetween(Window.unboundedPreceding, 0)
    before, name = F.lag("created_at").over(entity), F.col("event_name")
    gap = F.coalesce(gap_minute(F.col("created_at"), before), F.lit(0))
    rides = F.coalesce(name.contains(RIDE_DONE_SUBSTRING).cast("int"), F.lit(0))
    rows = rows.withColumns({"minute_diff_between_events": gap, "running_ride_count": F.sum(rides).over(so_far)})
    starts = (F.col("minute_diff_between_events") >= gap_minutes).cast("int")
    rows = rows.withColumn("sess_count", F.sum(starts).over(so_far))
    session = Window.partitionBy(USER_KEY, DEVICE_KEY, "sess_count")
    booked = F.max(matches_any(name, BOOKING_SUBSTRINGS)).over(session)
    return rows.withColumn("succesful_booking", F.when(booked, F.lit("Y")).otherwise(F.lit("N")))


def sessionize_clustered(
    table: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES, busy_share: int = BUSY_SHARE
) -> DataFrame:
    """The event columns of ``table`` with gap, ride count, session number and booking flag, as `sessionize` gives them.

    ``table`` is one written by `write_clustered_table`: bucketed by
    ``anonymous_key`` and ``device_key``.
    """
    busy = busy_entities(table, busy_share)
    rows = table.select(*EVENT_COLUMNS, USER_KEY, DEVICE_KEY).alias("t")
    # Fewer than `busy_share` keys, so they can be sent to every task.
    keys = F.broadcast(busy.alias("b"))
    is_busy = F.col(f"t.{USER_KEY}").eqNullSafe(F.col(f"b.{USER_KEY}")) & F.col(f"t.{DEVICE_KEY}").eqNullSafe(
        F.col(f"b.{DEVICE_KEY}")
    )
    labelled = label_in_place(rows.join(keys, is_busy, "left_anti"), gap_minutes)
    dealt = sessionize(rows.join(keys, is_busy, "left_semi").select(*EVENT_COLUMNS), gap_minutes=gap_minutes)
    return labelled.select(*EVENT_COLUMNS, *LABELS).unionByName(dealt.select(*EVENT_COLUMNS, *LABELS))
