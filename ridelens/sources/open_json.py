"""JSON events of any shape as one flat table, with columns for whatever fields turn up.

Nested objects become columns named by their path (``context.os.name``), to any
depth; lists stay single values.  Events are parsed once into lists of named
values, so fields that no one has foreseen need no schema.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ridelens.sources.payloads import KIND_JSON_ARRAY, KIND_JSON_OBJECT, classify, latest_responses

FIELDS = "array<struct<name string, kind string, value string>>"
#: Bodies parsed at a time, by their number of characters, to bound the memory that their fields take.
CHARS_AT_ONCE = 1_000_000
KINDS = {str: "string", bool: "boolean", int: "number", float: "number", list: "array"}


def events_of(body: str) -> list:
    """The events in a JSON body: the elements of its ``batch`` or of its array, or the object itself."""
    found = json.loads(body)
    if isinstance(found, dict):
        found = found["batch"] if "batch" in found else [found]
    return found if isinstance(found, list) else []


def flat_fields(event: object, path: str = "") -> Iterator[tuple[str, str | None, str | None]]:
    """Path, JSON type and text of every value in ``event``; both are None for a null."""
    for key, value in event.items() if isinstance(event, dict) else ():
        name = f"{path}.{key}" if path else key
        if isinstance(value, dict):
            yield from flat_fields(value, name)
        elif value is None:
            yield name, None, None
        else:
            yield name, KINDS[type(value)], value if isinstance(value, str) else json.dumps(value, ensure_ascii=False)


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([(name, pa.string()) for name in ("name", "kind", "value")]))
    names = ["request_id", "fields"]
    for batch in batches:
        ids, rows, chars = [], [], 0
        for request, body in zip(*batch.columns, strict=True):
            request, body = request.as_py(), body.as_py()
            if chars and chars + len(body) > CHARS_AT_ONCE:
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, kind)], names)
                ids, rows, chars = [], [], 0
            chars += len(body)
            for event in events_of(body):
                # A name can come up twice, as a key with a dot and as a path: the last value that isn't null counts.
                fields = {}
                for name, found, value in flat_fields(event):
                    if found or name not in fields:
                        fields[name] = {"name": name, "kind": found, "value": value}
                ids.append(request)
                rows.append(list(fields.values()))
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(rows, kind)], names)


def event_fields(responses: DataFrame) -> DataFrame:
    """``request_id`` and ``fields`` of every JSON event in the latest decodable responses."""
    bodies = classify(latest_responses(responses)).filter(
        F.col("_reason").isNull() & F.col("_kind").isin(KIND_JSON_OBJECT, KIND_JSON_ARRAY)
    )
    return bodies.select("request_id", "_body").mapInArrow(_parse, f"request_id long, fields {FIELDS}")


def describe_columns(events: DataFrame) -> DataFrame:
    """One row per field found in `event_fields`: name, events in which it isn't null, their JSON types, and the SQL type that holds them."""
    found = events.select(F.inline("fields")).groupBy(F.col("name").alias("column_name")).agg(
        F.count("kind").alias("filled_events"),
        F.array_sort(F.collect_set("kind")).alias("value_types"),
        F.bool_and(F.col("value").rlike(r"^-?\d{1,18}$")).alias("whole"),
    )

    def only(kind: str) -> Column:
        return F.col("value_types") == F.array(F.lit(kind))

    column_type = (
        F.when(only("boolean"), "boolean").when(only("number"), F.when(F.col("whole"), "bigint").otherwise("double")).otherwise("string")
    )
    return found.select("column_name", "filled_events", "value_types", column_type.alias("column_type"))


def flat_table(events: DataFrame, columns: dict[str, str]) -> DataFrame:
    """One row per event with a typed column for every name in ``columns``; values of mixed types and lists are JSON text.

    Names that differ only in case need ``spark.sql.caseSensitive``.
    """
    values = F.map_from_entries(F.transform("fields", lambda f: F.struct(f["name"], f["value"])))
    rows = events.select("request_id", values.alias("values"))
    # The id of the request is marked, as events may have a field of that name.
    return rows.select(
        F.col("request_id").alias("_request_id"),
        *[F.try_element_at("values", F.lit(name)).cast(kind).alias(name) for name, kind in columns.items()],
    )
