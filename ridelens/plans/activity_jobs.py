"""Activity, identity and data-quality reports over the stored event table.

Plain aggregations: each is one or two ``groupBy`` stages that Spark combines
on the map side, so their cost grows with the table but not with skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ridelens.functions.keys import DEVICE_KEY, ENC_DEVICE, ENC_USER, USER_KEY, encoded_keys, entity_keys
from ridelens.functions.text import fold_spelling
from ridelens.functions.timeutil import hour_start, seconds_double, week_start
from ridelens.operators.identity import identity_clusters as _identity_clusters
from ridelens.schema import EVENT_COLUMNS, RIDE_STARTED_FAILED, RIDE_STARTED_OK
from ridelens.sources.parquet import load_events


def _entity():
    return F.struct(F.col(ENC_USER), F.col(ENC_DEVICE))


def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    return encoded_keys(entity_keys(load_events(spark, folder)))


def weekly_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly cohorts by first week seen and how many members are active each later week."""
    ev = load_events(spark, folder).filter(F.col("anonymous_id").isNotNull())
    active = ev.select(
        F.lower("anonymous_id").alias("u"), week_start(F.col("created_at")).alias("week")
    ).distinct()
    cohorts = active.groupBy("u").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    j = active.join(cohorts, "u").withColumn(
        "week_offset", (F.datediff("week", "cohort_week") / 7).cast("int")
    )
    counts = j.groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("users"))
    return counts.join(sizes, "cohort_week").select("cohort_week", "week_offset", "users", "cohort_size")


def first_booking_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: first appearance, first successful ride start and the seconds between."""
    ev = load_events(spark, folder).filter(F.col("anonymous_id").isNotNull())
    out = ev.groupBy(F.lower("anonymous_id").alias(USER_KEY)).agg(
        F.min("created_at").alias("first_seen"),
        F.min(F.when(F.col("event_name") == RIDE_STARTED_OK, F.col("created_at"))).alias("first_start"),
    )
    return out.withColumn("seconds_to_first_start", seconds_double(F.col("first_start"), F.col("first_seen")))


def top_entities(spark: SparkSession, folder: str) -> DataFrame:
    """The ten entities with the most rows, with their share of all rows."""
    ev = entity_keys(load_events(spark, folder))
    counts = ev.groupBy(USER_KEY, DEVICE_KEY).agg(F.count(F.lit(1)).alias("events"))
    # Per-partition top-k, then a merge of at most ten rows per partition.
    top = counts.orderBy(
        F.col("events").desc(), F.col(USER_KEY).asc_nulls_first(), F.col(DEVICE_KEY).asc_nulls_first()
    ).limit(10)
    total = counts.agg(F.sum("events")).scalar()
    w = Window.orderBy(F.col("events").desc(), F.col(USER_KEY).asc_nulls_first(), F.col(DEVICE_KEY).asc_nulls_first())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        USER_KEY,
        DEVICE_KEY,
        "events",
        (F.col("events") / total).alias("share"),
    )


def entity_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Install and device ids stored in more than one letter case."""
    ev = load_events(spark, folder)
    parts = []
    for kind, col in (("anonymous_id", "anonymous_id"), ("device", "context_device_id")):
        spell = ev.filter(F.col(col).isNotNull()).groupBy(F.lower(col).alias("id_key"), F.col(col).alias("s")).agg(
            F.count(F.lit(1)).alias("n")
        )
        per_id = spell.groupBy("id_key").agg(
            F.count(F.lit(1)).alias("spellings"), F.sum("n").alias("rows"), F.max("n").alias("_top")
        )
        parts.append(
            per_id.filter(F.col("spellings") >= 2).select(
                F.lit(kind).alias("kind"),
                "id_key",
                "spellings",
                F.col("rows").cast("bigint"),
                (F.col("rows") - F.col("_top")).cast("bigint").alias("minority_rows"),
            )
        )
    return parts[0].unionByName(parts[1])


def shared_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Devices seen under two or more install ids."""
    ev = load_events(spark, folder).filter(F.col("context_device_id").isNotNull())
    out = ev.groupBy(F.lower("context_device_id").alias(DEVICE_KEY)).agg(
        F.countDistinct(F.lower("anonymous_id")).alias("users"),
        F.count(F.lit(1)).alias("events"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return out.filter(F.col("users") >= 2)


def multi_device_users(spark: SparkSession, folder: str) -> DataFrame:
    """Install ids seen on two or more devices."""
    ev = load_events(spark, folder).filter(F.col("anonymous_id").isNotNull())
    out = ev.groupBy(F.lower("anonymous_id").alias(USER_KEY)).agg(
        F.countDistinct(F.lower("context_device_id")).alias("devices"),
        F.count(F.lit(1)).alias("events"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return out.filter(F.col("devices") >= 2)


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Install ids grouped into people through shared devices, transitively."""
    return _identity_clusters(load_events(spark, folder))


def failed_start_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of ride start attempts that failed, per city and day."""
    ev = load_events(spark, folder).filter(F.col("event_name").isin(RIDE_STARTED_OK, RIDE_STARTED_FAILED))
    out = ev.groupBy("business_zoned", F.to_date("created_at").alias("start_date")).agg(
        F.sum(F.when(F.col("event_name") == RIDE_STARTED_OK, 1).otherwise(0)).cast("bigint").alias("starts_ok"),
        F.sum(F.when(F.col("event_name") == RIDE_STARTED_FAILED, 1).otherwise(0)).cast("bigint").alias("starts_failed"),
    )
    return out.withColumn("failed_share", F.col("starts_failed") / (F.col("starts_ok") + F.col("starts_failed")))


def event_name_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog of stored event names with counts, entities, time range and folded spelling."""
    ev = _keyed(spark, folder)
    out = ev.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(ENC_USER, ENC_DEVICE).alias("entities"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"),
    )
    return out.withColumn("folded", fold_spelling(F.col("event_name")))


def hourly_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and distinct entities per hour and event name."""
    ev = _keyed(spark, folder)
    return ev.groupBy(hour_start(F.col("created_at")).alias("hour"), "event_name").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct(ENC_USER, ENC_DEVICE).alias("entities")
    )


def app_version_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """Daily users and events per app version and the version's share of that day's users."""
    ev = load_events(spark, folder).withColumns(
        {"day": F.to_date("created_at"), "_u": F.lower("anonymous_id")}
    )
    per = ev.groupBy("day", "context_app_version").agg(
        F.countDistinct("_u").alias("users"), F.count(F.lit(1)).alias("events")
    )
    day_users = ev.groupBy("day").agg(F.countDistinct("_u").alias("_day_users"))
    out = per.join(day_users, "day")
    return out.select(
        "day",
        "context_app_version",
        "users",
        "events",
        F.when(F.col("_day_users") > 0, F.col("users") / F.col("_day_users")).alias("user_share"),
    )


def os_share_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Devices and events per operating system within each city."""
    ev = load_events(spark, folder)
    out = ev.groupBy("business_zoned", "context_os_name").agg(
        F.countDistinct(F.lower("context_device_id")).alias("devices"), F.count(F.lit(1)).alias("events")
    )
    # The aggregated table has one row per (zone, os); the share sums within a zone.
    return out.withColumn("event_share", F.col("events") / F.sum("events").over(Window.partitionBy("business_zoned")))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per event day: rows arriving more than an hour late and the worst delay."""
    ev = load_events(spark, folder).withColumn("_delay", seconds_double(F.col("received_at"), F.col("created_at")))
    out = ev.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.when(F.col("_delay") > 3600, 1).otherwise(0)).cast("bigint").alias("late_rows"),
        F.max("_delay").alias("max_delay_seconds"),
    )
    return out.select("day", "rows", "late_rows", (F.col("late_rows") / F.col("rows")).alias("late_share"), "max_delay_seconds")


def clock_skew_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Events received before they were created (phone clock ahead)."""
    ev = load_events(spark, folder).filter(F.col("received_at") < F.col("created_at"))
    return ev.select(*EVENT_COLUMNS, seconds_double(F.col("created_at"), F.col("received_at")).alias("skew_seconds"))


def approx_daily_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and an estimate (HyperLogLog++, about 1% error) of distinct entities per day."""
    ev = _keyed(spark, folder)
    return ev.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(_entity(), rsd=0.01).cast("double").alias("approx_entities"),
    )


def dedupe_events(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct stored rows: exact repeats kept once."""
    # Rows are dealt first: most are distinct, so looking for repeats in what a task reads would only fill its memory.
    return load_events(spark, folder).select(*EVENT_COLUMNS).repartition(*EVENT_COLUMNS).distinct()


def duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events stored more than once, as exact copies or as resends with another receive time."""
    keys = [c for c in EVENT_COLUMNS if c != "received_at"]
    out = load_events(spark, folder).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("received_at").alias("distinct_received"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return out.filter(F.col("copies") >= 2)
