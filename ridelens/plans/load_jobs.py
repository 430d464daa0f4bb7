"""Loading jobs: raw export lines, legacy lines, API bodies and Parquet into the event table.

Library functions take DataFrames and target folders; the ``(spark, folder)``
jobs at the bottom read the sample tables and write into a fresh run folder
under the session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Observation, SparkSession, functions as F, types as T

from ridelens.functions.hashing import with_row_hash
from ridelens.functions.keys import DEVICE_KEY, USER_KEY
from ridelens.functions.timeutil import millisecond_start, time_chunk
from ridelens.operators import validate
from ridelens.operators.key_filter import mark_matches
from ridelens.runtime import new_run_dir
from ridelens.schema import EVENT_COLUMNS, EVENT_TABLE
from ridelens.sinks import hash_index, tables
from ridelens.sources import delimited, open_json, payloads
from ridelens.sources.delimited import FIELD_NAMES, read_delimited_lines, split_lines
from ridelens.sources.fixed_width import read_fixed_width as _cut_fixed
from ridelens.sources.parquet import load_events, read_table
from ridelens.sources.text_files import read_text_lines, read_text_records

HASHED = EVENT_COLUMNS + ["col_hash"]
# Whose values count first where copies of one event differ.
SOURCE_ORDER = ["stored", "export", "legacy", "api"]


@dataclass
class LoadResult:
    """The rows that a load appended, where it put rejected input, and how many rows it read, took and refused."""

    accepted: DataFrame
    quarantine_path: str
    counts: dict[str, int]


class LoadRefused(Exception):
    """A load that had to be all or nothing held rows that the table refuses; none was appended."""


# --- parsing steps -------------------------------------------------------------------------


def parsed_export_lines(lines: DataFrame) -> DataFrame:
    """Export lines split into text fields with NULL markers turned into NULL (keeps line_no)."""
    return delimited.normalize_nulls(read_delimited_lines(lines, keep=("line_id", "file_name", "line_no")))


def conform_rows(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Rows the event table accepts, typed."""
    ok, _ = validate.split_valid(parsed)
    return validate.typed_rows(ok, keep=keep)


def conform_rejects_rows(parsed: DataFrame, keep: tuple[str, ...] = ("line_id", "file_name", "line_no")) -> DataFrame:
    """Rows the event table refuses, with the first failing check."""
    _, bad = validate.split_valid(parsed)
    return bad.select(*keep, F.col("_reason").alias("reason"))


def legacy_fields(lines: DataFrame) -> DataFrame:
    """Fixed-width lines cut into fields with NULL markers turned into NULL."""
    return delimited.normalize_nulls(_cut_fixed(lines))


# --- loaders -------------------------------------------------------------------------------


def _load(parsed: DataFrame, keep: tuple[str, ...], target: str, quarantine_path: str, field_count: str | None = None,
          reject_keep: tuple[str | Column, ...] | None = None, undecoded: DataFrame | None = None,
          schema: T.StructType = EVENT_TABLE, hashed: bool = True, refuse: bool = False) -> LoadResult:
    """Validate text rows by the table's ``schema``, write rejects to quarantine and append accepted rows.

    ``keep`` are columns that lead an accepted row back to its input; they are
    stored with it, and so is the event hash if ``hashed``.  ``undecoded`` is
    further rejected input with a reason.  With ``refuse``, any reject stops the
    load before it appends a row.  The validated rows are kept (memory, then disk) only while the quarantine and
    the append are written, so the input is parsed once for both; lost blocks
    are recomputed from the input.
    """
    spark = parsed.sparkSession
    x = parsed.withColumn("_reason", validate.reject_reason(parsed, field_count, schema))
    x = x.persist(StorageLevel.MEMORY_AND_DISK)
    bad = x.filter(F.col("_reason").isNotNull()).select(*(reject_keep or keep), F.col("_reason").alias("reason"))
    if undecoded is not None:
        bad = bad.unionByName(undecoded)
    accepted = validate.typed_rows(x.filter(F.col("_reason").isNull()), keep, schema)
    if hashed:
        accepted = with_row_hash(accepted)
    accepted = accepted.select(*schema.fieldNames(), *["col_hash"] * hashed, *keep)
    tables.ensure_table(spark, target, accepted.schema)
    try:
        rejected_rows, accepted_rows = Observation("rejected"), Observation("accepted")
        one = F.count(F.lit(1)).alias("rows")
        bad.observe(rejected_rows, one).write.mode("errorifexists").parquet(quarantine_path)
        if refuse and rejected_rows.get["rows"]:
            raise LoadRefused(f"{rejected_rows.get['rows']} rows can't enter {target}; see {quarantine_path}")
        loaded = tables.append(accepted.observe(accepted_rows, one), target)
        counts = {"accepted": accepted_rows.get["rows"], "rejected": rejected_rows.get["rows"]}
    finally:
        x.unpersist()
    return LoadResult(spark.read.schema(accepted.schema).parquet(loaded), quarantine_path, counts)


def load_export_lines(lines: DataFrame, target: str, quarantine_path: str) -> LoadResult:
    """Load delimited export lines: split, NULL-normalise, validate, quarantine, hash, append."""
    result = _load(parsed_export_lines(lines), ("line_id",), target, quarantine_path, "field_count")
    result.counts["read"] = lines.count()
    return result


def load_legacy_lines(lines: DataFrame, target: str, quarantine_path: str) -> LoadResult:
    """Load fixed-width legacy lines: cut, NULL-normalise, validate, quarantine, hash, append."""
    result = _load(legacy_fields(lines), ("line_id",), target, quarantine_path)
    result.counts["read"] = lines.count()
    return result


def load_api_bodies(responses: DataFrame, target: str, quarantine_path: str) -> LoadResult:
    """Load API responses: decode bodies, validate events, quarantine, hash, append.

    The quarantine holds bodies that can't be decoded as well as refused events.
    """
    undecoded = payloads.quarantine(responses).select("request_id", "reason")
    decoded = payloads.decode_events(responses)
    result = _load(decoded, ("request_id",), target, quarantine_path, "field_count", undecoded=undecoded)
    result.counts["read"] = responses.count()
    return result


def load_text_files(spark: SparkSession, path: str, target: str, quarantine_path: str, sep: str = ";",
                    header: bool = True, spans: list[tuple[str, int, int]] | None = None) -> LoadResult:
    """Load every text file under ``path``: fields cut at ``spans`` if given, else split at ``sep``.

    ``header`` tells whether each file's first line is a header.  Accepted rows
    and quarantined lines carry the ``file_name`` relative to ``path``.  Lines
    read are those that hold data: neither headers nor blank.
    """
    lines = read_text_lines(spark, path, header)
    if spans:
        parsed = _cut_fixed(lines, spans, keep=("file_name", "line"))
    else:
        parsed = split_lines(lines, sep, keep=("file_name", "line"))
    result = _load(delimited.normalize_nulls(parsed), ("file_name",), target, quarantine_path,
                   None if spans else "field_count", reject_keep=("file_name", "line"))
    result.counts["read"] = result.counts["accepted"] + result.counts["rejected"]
    return result


def load_table(spark: SparkSession, path: str, schema: T.StructType, target: str, quarantine_path: str, sep: str = ";",
               header: bool = True, refuse: bool = False) -> LoadResult:
    """Load delimited text files into a table of any ``schema``, which is created if absent.

    ``path`` is a file or a folder.  Fields match columns by position and may
    hold separators and line breaks between double quotes.  ``schema`` tells
    which columns are required (not nullable) and how long texts may be
    (``VarcharType``).  Records that don't fit go to the quarantine with their
    file, text and reason; with ``refuse``, the load then stops with
    `LoadRefused` and appends nothing.
    """
    names = schema.fieldNames()
    # The table may have columns of any name, so those of the input are marked.
    given = read_text_records(spark, path, header).select(
        "line", F.col("file_name").alias("_file_name"), F.col("line").alias("_record")
    )
    parsed = delimited.normalize_nulls(split_lines(given, sep, ("_file_name", "_record"), names), names)
    rejected = (F.col("_file_name").alias("file_name"), F.col("_record").alias("record"))
    result = _load(parsed, (), target, quarantine_path, "field_count", rejected, schema=schema, hashed=False, refuse=refuse)
    result.counts["read"] = result.counts["accepted"] + result.counts["rejected"]
    return result


def counts_by_file(result: LoadResult) -> DataFrame:
    """Lines read, accepted and rejected per file of a `load_text_files` load."""
    rejected = result.accepted.sparkSession.read.parquet(result.quarantine_path)
    outcome = result.accepted.select("file_name", F.lit(1).alias("ok")).unionByName(
        rejected.select("file_name", F.lit(0).alias("ok"))
    )
    return outcome.groupBy("file_name").agg(
        F.count("*").alias("read"), F.sum("ok").alias("accepted"), F.sum(1 - F.col("ok")).alias("rejected")
    )


def load_parquet_rows(events: DataFrame, target: str, quarantine_path: str) -> LoadResult:
    """Load typed event rows from Parquet: check limits and times, quarantine, hash, append."""
    spark = events.sparkSession
    x = events.select(*EVENT_COLUMNS).withColumn("reason", validate.reject_reason(events, None))
    accepted = with_row_hash(x.filter("reason IS NULL").drop("reason")).select(*HASHED)
    tables.ensure_table(spark, target)
    rejected_rows, accepted_rows = Observation("rejected"), Observation("accepted")
    one = F.count(F.lit(1)).alias("rows")
    x.filter("reason IS NOT NULL").observe(rejected_rows, one).write.mode("errorifexists").parquet(quarantine_path)
    loaded = tables.append(accepted.observe(accepted_rows, one), target)
    counts = {"read": events.count(), "accepted": accepted_rows.get["rows"], "rejected": rejected_rows.get["rows"]}
    return LoadResult(spark.read.schema(accepted.schema).parquet(loaded), quarantine_path, counts)


def stored_hashes(stored: DataFrame) -> DataFrame:
    """The col_hash of every stored row, computed where the table has none."""
    return with_row_hash(stored.select(*[c for c in HASHED if c in stored.columns])).select("col_hash")


def known_hashes(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The distinct ``col_hash`` of ``batch`` that rows of ``stored`` have.

    Equal rows were created at the same time, so only stored rows that can have
    a creation time of the batch are hashed and shuffled.
    """
    near = mark_matches(stored, batch, ["created_at"]).filter("_may_match")
    return stored_hashes(near).join(batch.select("col_hash").distinct(), "col_hash", "left_semi").distinct()


def incremental_append(batch: DataFrame, stored: DataFrame, target: str, index: str | None = None) -> tuple[DataFrame, dict]:
    """Append the batch's new distinct hashes to ``target``; returns (appended rows, counts).

    ``stored`` is the table the batch is matched against; rows already in the
    target folder count as stored too, so a rerun, or a restart after a stop,
    appends nothing twice.  The stored rows are read and hashed once.  Tables
    that are loaded often keep an ``index`` of their hashes (`sinks.hash_index`)
    at that path: it is made on the first load, and later ones read only the
    days that their batch holds.
    """
    spark = batch.sparkSession
    tables.ensure_table(spark, target)
    rows = batch.select(*HASHED).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if index is None:
            existing = stored.select(*EVENT_COLUMNS).unionByName(tables.read_appended(spark, target, EVENT_COLUMNS))
            seen = known_hashes(rows, existing)
        else:
            if not tables.exists(spark, f"{index}/load_id=stored/_SUCCESS"):
                hash_index.add_hashes(with_row_hash(stored), index, "stored")
            # A load that stopped before it was indexed is indexed now.
            for load in tables.load_ids(spark, target):
                if not tables.exists(spark, f"{index}/load_id={load}/_SUCCESS"):
                    hash_index.add_hashes(spark.read.schema(tables.HASHED_EVENT_SCHEMA).parquet(f"{target}/load_id={load}"), index, load)
            seen = hash_index.known_hashes(rows, index)
        seen = tables.write_version(seen, new_run_dir(spark, "seen-hashes"))
        batch_rows, new_rows = Observation("batch"), Observation("appended")
        one = F.count(F.lit(1)).alias("rows")
        new = rows.observe(batch_rows, one).join(seen, "col_hash", "left_anti").dropDuplicates(["col_hash"])
        folder = tables.append(new.observe(new_rows, one), target)
        # A batch row that is neither stored nor appended repeats another row of the batch.
        counts = {
            "batch_rows": batch_rows.get["rows"],
            "appended": new_rows.get["rows"],
            "already_stored": rows.join(seen, "col_hash", "left_semi").count(),
        }
    finally:
        rows.unpersist()
    return spark.read.parquet(folder).select(*HASHED), counts


def load_new_export_rows(lines: DataFrame, stored: DataFrame, target: str, quarantine_path: str) -> tuple[DataFrame, dict]:
    """Validate export lines once: quarantine the rejects, append the new distinct rows to ``target``.

    Returns the appended rows and the counts (lines rejected, batch rows,
    rows already stored, rows appended).
    """
    checked = parsed_export_lines(lines)
    x = checked.withColumn("_reason", validate.reject_reason(checked, "field_count")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        obs = Observation("rejected")
        x.filter(F.col("_reason").isNotNull()).select("line_id", F.col("_reason").alias("reason")).observe(
            obs, F.count(F.lit(1)).alias("rows")
        ).write.mode("errorifexists").parquet(quarantine_path)
        ok = x.filter(F.col("_reason").isNull())
        batch = with_row_hash(validate.typed_rows(ok)).select(*HASHED)
        appended, counts = incremental_append(batch, stored, target)
        counts["rejected"] = obs.get["rows"]
    finally:
        x.unpersist()
    return appended, counts


# --- (spark, folder) jobs -------------------------------------------------------------------


def read_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines parsed into text fields, values as written."""
    return read_delimited_lines(read_table(spark, folder, "event_lines"))


def normalize_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed export lines with missing-value markers turned into NULL."""
    return delimited.normalize_nulls(read_delimited_lines(read_table(spark, folder, "event_lines")))


def conform(spark: SparkSession, folder: str) -> DataFrame:
    """Export rows the event table accepts, typed."""
    return conform_rows(parsed_export_lines(read_table(spark, folder, "event_lines")))


def conform_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines the event table refuses, with the first reason."""
    return conform_rejects_rows(parsed_export_lines(read_table(spark, folder, "event_lines")))


def read_fixed_width(spark: SparkSession, folder: str) -> DataFrame:
    """Legacy fixed-width lines cut into the eight fields."""
    return _cut_fixed(read_table(spark, folder, "fixed_lines"))


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """API response bodies decoded into event rows as text."""
    return payloads.decode_events(read_table(spark, folder, "api_responses")).select("request_id", *FIELD_NAMES)


def api_event_details(spark: SparkSession, folder: str) -> DataFrame:
    """Every field of the export API's JSON events as columns, with the batch's page and send time."""
    return payloads.event_details(read_table(spark, folder, "api_responses"))


def load_open_json(responses: DataFrame, path: str) -> DataFrame:
    """Write the JSON events of ``responses`` as a flat table with a column for every field found, and describe its columns.

    The table has one row per event; the number of columns is that of the
    distinct fields.  Names keep their case.
    """
    spark = responses.sparkSession
    events = tables.write_version(open_json.event_fields(responses), f"{path}/fields")
    columns = tables.write_version(open_json.describe_columns(events), f"{path}/columns")
    types = {row.column_name: row.column_type for row in columns.orderBy("column_name").collect()}
    case_sensitive = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        open_json.flat_table(events, types).write.mode("errorifexists").parquet(f"{path}/events")
    finally:
        spark.conf.set("spark.sql.caseSensitive", case_sensitive)
    return columns


def flatten_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of the flat table of all JSON events, with how many events fill them and with what."""
    columns = load_open_json(read_table(spark, folder, "api_responses"), new_run_dir(spark, "flatten_payloads"))
    return columns.select("column_name", "filled_events", "value_types")


def payload_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """API responses that yield no events, with the reason."""
    return payloads.quarantine(read_table(spark, folder, "api_responses"))


def row_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored row with its content hash."""
    return with_row_hash(load_events(spark, folder).select(*EVENT_COLUMNS)).select(*HASHED)


def hash_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Stored table with col_hash filled where missing, written as a new version and read back."""
    out = new_run_dir(spark, "hash_backfill")
    return tables.write_version(with_row_hash(load_events(spark, folder)).select(*HASHED), out)


def _run_load(run: str, rows: DataFrame, load: Callable[[DataFrame, str, str], LoadResult]) -> DataFrame:
    """Load ``rows`` into the table, quarantine and counts under ``run``; returns the accepted rows."""
    result = load(rows, f"{run}/events", f"{run}/quarantine")
    tables.write_counts(rows.sparkSession, result.counts, f"{run}/counts")
    return result.accepted


def load_event_file(spark: SparkSession, folder: str) -> DataFrame:
    """Load export lines into a new event table with quarantine; returns the accepted rows."""
    return _run_load(new_run_dir(spark, "load_event_file"), read_table(spark, folder, "event_lines"), load_export_lines)


def load_fixed_width_file(spark: SparkSession, folder: str) -> DataFrame:
    """Load legacy lines into a new event table with quarantine; returns the accepted rows."""
    run = new_run_dir(spark, "load_fixed_width_file")
    return _run_load(run, read_table(spark, folder, "fixed_lines"), load_legacy_lines)


def load_api_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Load API bodies into a new event table with quarantine; returns the accepted rows."""
    run = new_run_dir(spark, "load_api_payloads")
    return _run_load(run, read_table(spark, folder, "api_responses"), load_api_bodies)


def load_parquet_events(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored Parquet events into a new, hashed event table; returns the loaded rows."""
    return _run_load(new_run_dir(spark, "load_parquet_events"), load_events(spark, folder), load_parquet_rows)


def new_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted export rows whose hash is not in the stored table (repeats kept)."""
    batch = with_row_hash(conform(spark, folder))
    return batch.join(known_hashes(batch, load_events(spark, folder)), "col_hash", "left_anti").select("line_id", *HASHED)


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Append new distinct export rows to a target holding the stored table's rows; returns them."""
    run = new_run_dir(spark, "incremental_load")
    appended, counts = load_new_export_rows(
        read_table(spark, folder, "event_lines"), load_events(spark, folder), f"{run}/appended", f"{run}/quarantine"
    )
    tables.write_counts(spark, counts, f"{run}/counts")
    return appended


def _every_source(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """Rows of the stored table and of all raw sources with their ``source``, each raw one loaded under ``run``."""
    loads = {
        "export": ("event_lines", load_export_lines),
        "legacy": ("fixed_lines", load_legacy_lines),
        "api": ("api_responses", load_api_bodies),
    }
    rows = load_events(spark, folder).select(*EVENT_COLUMNS, F.lit("stored").alias("source"))
    for source, (table, load) in loads.items():
        loaded = _run_load(f"{run}/{source}", read_table(spark, folder, table), load)
        rows = rows.unionByName(loaded.select(*EVENT_COLUMNS, F.lit(source).alias("source")))
    return rows


def by_entity_hour(rows: DataFrame) -> tuple[DataFrame, list[str]]:
    """Deal out events by entity and hour of creation; returns them with the columns that tell these.

    Copies of an event agree in both, so groupings that include these columns
    shuffle nothing more.  Rows of one entity and hour share most values, so
    they take less room, shuffled and stored, than rows dealt by their hash.
    """
    places = {
        USER_KEY: F.lower("anonymous_id"),
        DEVICE_KEY: F.lower("context_device_id"),
        "_hour": time_chunk(F.col("created_at"), 3600),
    }
    return rows.repartition(*places.values()).withColumns(places), list(places)


def unify_sources(rows: DataFrame) -> DataFrame:
    """One row per distinct event hash, with the hash and the sorted names of its sources, from rows with a ``source``."""
    dealt, places = by_entity_hour(rows)
    unified = with_row_hash(dealt).groupBy(*places, "col_hash").agg(
        F.min(F.struct(*EVENT_COLUMNS)).alias("row"), F.array_sort(F.collect_set("source")).alias("sources")
    )
    return unified.select("row.*", "col_hash", "sources")


def load_all_sources(spark: SparkSession, folder: str) -> DataFrame:
    """One row per distinct hash over the stored table and all three raw sources, with its sources.

    The rows per combination of sources are counted beside the table.
    """
    run = new_run_dir(spark, "load_all_sources")
    unified = tables.write_version(unify_sources(_every_source(spark, folder, run)), f"{run}/events")
    unified.groupBy("sources").count().write.parquet(f"{run}/counts")
    return unified


def copy_key() -> dict[str, Column]:
    """What copies of one event agree in: lower-cased ids, trimmed name and creation time to the millisecond."""
    return {
        USER_KEY: F.lower("anonymous_id"),
        DEVICE_KEY: F.lower("context_device_id"),
        "event_name": F.trim("event_name"),
        "created_at": millisecond_start(F.col("created_at")),
    }


def merge_copies(rows: DataFrame) -> DataFrame:
    """One row per real event from rows with a ``source``, gaps filled from the event's other copies.

    Copies agree in their `copy_key`.  Every other field takes the first value there is, by the order
    of `SOURCE_ORDER`, then receive time, then the value itself.
    """
    place = F.array_position(F.lit(SOURCE_ORDER), F.col("source"))

    def first(column: str) -> Column:
        ranked = F.struct(place.alias("place"), F.col("received_at").alias("at"), F.col(column).alias("value"))
        return F.min(F.when(F.col(column).isNotNull(), ranked))["value"].alias(column)

    filled = ["received_at", "business_zoned", "context_app_version", "context_os_name"]
    dealt, places = by_entity_hour(rows)
    keys = {name: column for name, column in copy_key().items() if name not in places}
    merged = dealt.groupBy(*places, *[column.alias(f"_{name}") for name, column in keys.items()]).agg(
        *map(first, filled), F.count("*").alias("copies"), F.array_sort(F.collect_set("source")).alias("sources")
    )
    found = [F.col(name if name in places else f"_{name}").alias(name) for name in copy_key()]
    return merged.select(*found, *filled, "copies", "sources")


def merge_event_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table and all raw sources merged into one record per real event."""
    run = new_run_dir(spark, "merge_event_copies")
    return tables.write_version(merge_copies(_every_source(spark, folder, run)), f"{run}/events")


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: lines, data lines, accepted, rejected, already stored and new hashes."""
    lines = read_table(spark, folder, "event_lines")
    parsed = parsed_export_lines(lines)
    ok, bad = validate.split_valid(parsed)
    accepted = with_row_hash(validate.typed_rows(ok, keep=("file_name",)))
    seen = known_hashes(accepted, load_events(spark, folder)).withColumn("_stored", F.lit(True))
    acc = accepted.join(seen, "col_hash", "left").groupBy("file_name").agg(
        F.count(F.lit(1)).alias("accepted"),
        F.sum(F.when(F.col("_stored"), 1).otherwise(0)).cast("bigint").alias("already_stored"),
        F.countDistinct(F.when(F.col("_stored").isNull(), F.col("col_hash"))).alias("new_hashes"),
    )
    rej = bad.groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected"))
    all_lines = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines"))
    out = all_lines.join(acc, "file_name", "left").join(rej, "file_name", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "file_name",
        "lines",
        (F.coalesce("accepted", zero) + F.coalesce("rejected", zero)).alias("data_lines"),
        F.coalesce("accepted", zero).alias("accepted"),
        F.coalesce("rejected", zero).alias("rejected"),
        F.coalesce("already_stored", zero).alias("already_stored"),
        F.coalesce("new_hashes", zero).alias("new_hashes"),
    )


def drop_columns_of(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop ``names`` (exact, case-sensitive); an unknown name is an error."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*[c for c in df.columns if c not in set(names)])


def drop_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The stored events without received_at."""
    return drop_columns_of(load_events(spark, folder), ["received_at"])


def export_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the stored events as CSV with a row index and read the files back."""
    ev = load_events(spark, folder).select(*EVENT_COLUMNS)
    order = ["created_at", "received_at"] + [c for c in EVENT_COLUMNS if c not in ("created_at", "received_at")]
    return tables.export_csv(ev, new_run_dir(spark, "export_csv"), order)
