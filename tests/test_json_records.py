import pytest

from ridelens.sources.json_records import explode_records, flatten_json


def test_flatten_nested_keeps_lists(spark):
    df = spark.createDataFrame(
        [(1, (("iOS",),), ["a", "b"]), (2, None, [])],
        "id bigint, context struct<os: struct<name: string>>, tags array<string>",
    )
    flat = flatten_json(df)
    assert flat.columns == ["id", "context.os.name", "tags"]
    rows = sorted(flat.collect())
    assert rows[0][1] == "iOS" and rows[0][2] == ["a", "b"] and rows[1][1] is None
    assert flatten_json(df, max_level=1).columns == ["id", "context.os", "tags"]


def test_explode_records_with_meta(spark):
    df = spark.createDataFrame(
        [(1, [(1, 2.0), (2, 3.5)]), (2, []), (3, None)],
        "o_orderkey bigint, items array<struct<l_linenumber: int, l_quantity: double>>",
    )
    out = explode_records(df, ["items"], meta=["o_orderkey"], record_prefix="item.")
    assert out.columns == ["o_orderkey", "item.l_linenumber", "item.l_quantity"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 1, 2.0), (1, 2, 3.5)]
    with pytest.raises(ValueError):
        # The parent key and a record field share a name.
        clash = df.selectExpr("o_orderkey", "transform(items, x -> named_struct('o_orderkey', x.l_linenumber)) AS items")
        explode_records(clash, ["items"], meta=["o_orderkey"])


def test_explode_nested_record_path(spark):
    df = spark.createDataFrame(
        [("b1", [([("e1",), ("e2",)],), ([("e3",)],)])],
        "batch_id string, pages array<struct<events: array<struct<name: string>>>>",
    )
    out = explode_records(df, ["pages", "events"], meta=["batch_id"], meta_prefix="meta.")
    assert sorted(tuple(r) for r in out.collect()) == [("b1", "e1"), ("b1", "e2"), ("b1", "e3")]
    assert out.columns == ["meta.batch_id", "name"]
