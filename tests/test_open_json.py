import datetime as dt
import json

import pyarrow as pa

from ridelens.plans import load_jobs
from ridelens.sources import open_json

SCHEMA = "request_id long, url string, status int, content_type string, body string, fetched_at timestamp_ntz"


def _responses(spark, bodies):
    at = dt.datetime(2020, 6, 1)
    return spark.createDataFrame([(i, "u", 200, "application/json", body, at) for i, body in enumerate(bodies)], SCHEMA)


def test_unforeseen_fields_become_columns(spark, scratch_dir):
    # Made-up events: a repeated key, names that differ in case, a dot in a key, mixed types, lists and nulls.
    bodies = [
        '{"batch": [{"a": {"b": {"c": 1}}, "n": null}, {"a": {"b": {"c": 2.5}}, "Tags": [{"x": 1}], "tags": "é"}], "page": 3}',
        '[{"a.b": {"c": 7}, "mixed": true, "empty": {}}, {"mixed": "yes", "ok": false, "big": 12345678901}]',
        ' {"k": 1, "k": "last", "request_id": 5}',
        '{"batch": 5}',
        "[]",
    ]
    found = load_jobs.load_open_json(_responses(spark, bodies), f"{scratch_dir}/flat")
    assert {r.column_name: (r.filled_events, r.value_types, r.column_type) for r in found.collect()} == {
        "a.b.c": (3, ["number"], "double"),
        "n": (0, [], "string"),
        "Tags": (1, ["array"], "string"),
        "tags": (1, ["string"], "string"),
        "mixed": (2, ["boolean", "string"], "string"),
        "ok": (1, ["boolean"], "boolean"),
        "big": (1, ["number"], "bigint"),
        "k": (1, ["string"], "string"),
        "request_id": (1, ["number"], "bigint"),
    }
    case_sensitive = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        rows = [r.asDict() for r in spark.read.parquet(f"{scratch_dir}/flat/events").collect()]
    finally:
        spark.conf.set("spark.sql.caseSensitive", case_sensitive)
    filled = sorted(json.dumps({k: v for k, v in r.items() if v is not None and k != "_request_id"}, sort_keys=True) for r in rows)
    assert filled == sorted(
        [
            '{"a.b.c": 1.0}',
            '{"Tags": "[{\\"x\\": 1}]", "a.b.c": 2.5, "tags": "\\u00e9"}',
            '{"a.b.c": 7.0, "mixed": "true"}',
            '{"big": 12345678901, "mixed": "yes", "ok": false}',
            '{"k": "last", "request_id": 5}',
        ]
    )


def test_no_events_give_no_columns(spark, scratch_dir):
    assert load_jobs.load_open_json(_responses(spark, ["[]"]), f"{scratch_dir}/flat").count() == 0


def test_few_bodies_are_parsed_at_a_time(monkeypatch):
    monkeypatch.setattr(open_json, "CHARS_AT_ONCE", 20)
    bodies = pa.record_batch([pa.array(range(9)), pa.array(['{"a": 1}'] * 9)], ["request_id", "_body"])
    parsed = list(open_json._parse(iter([bodies])))
    assert [len(batch) for batch in parsed] == [2, 2, 2, 2, 1]
    assert [i for batch in parsed for i in batch.column(0).to_pylist()] == list(range(9))
