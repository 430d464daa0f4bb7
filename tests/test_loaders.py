import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from ridelens.functions.hashing import record_text, row_hash
from ridelens.plans import load_jobs
from ridelens.sources.delimited import normalize_nulls, read_delimited_lines, split_fields
from tests.fixtures import event, frame

HEADER = "anonymous_id;business_zoned;context_app_version;context_device_id;context_os_name;event_name;received_at;created_at"


def _lines(spark, texts, file_name="f1.csv"):
    rows = [(i + 1, file_name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")


def test_delimited_quotes_nulls_and_counts(spark):
    # Made-up export lines for the test: quoted separators, doubled quotes, markers, short and long lines.
    texts = [
        "﻿" + HEADER,
        'U1;Hamburg;3.10;D1;iOS;"Promo; ""Free"" ride";2020-06-01 10:00:00.5;2020-06-01 10:00:00\r',
        "U2;NA;;D2;Android;Map Viewed;2020-06-01 10:00:00;2020-06-01 09:59:59",
        "",
        "\r",
        "U3;Berlin;3.1.2;D3;iOS;Map Viewed;2020-06-01 10:00:00",
        "U4;Berlin;3.1.2;D4;iOS;Map Viewed;2020-06-01 10:00:00;2020-06-01 09:00:00;extra",
        'U5;"";null;D5;iOS; NA;2020-06-01 10:00:00;2020-06-01 09:00:00',
    ]
    got = {r["line_id"]: r for r in read_delimited_lines(_lines(spark, texts)).collect()}
    assert sorted(got) == [2, 3, 6, 7, 8]
    assert got[2]["event_name"] == 'Promo; "Free" ride' and got[2]["context_app_version"] == "3.10"
    assert got[2]["created_at"] == "2020-06-01 10:00:00" and got[2]["field_count"] == 8
    assert got[3]["business_zoned"] == "NA" and got[3]["context_app_version"] == ""
    assert got[6]["field_count"] == 7 and got[6]["created_at"] is None
    assert got[7]["field_count"] == 9
    norm = {r["line_id"]: r for r in normalize_nulls(read_delimited_lines(_lines(spark, texts))).collect()}
    assert norm[3]["business_zoned"] is None and norm[3]["context_app_version"] is None
    assert norm[8]["business_zoned"] is None and norm[8]["context_app_version"] is None
    assert norm[8]["event_name"] == " NA"


def test_conform_and_rejects_partition_the_lines(spark):
    # Made-up export lines for the test: bad times, a long zone and a wrong field count.
    texts = [
        HEADER,
        "U1;Hamburg;3.1;D1;iOS;Map Viewed;2020-06-01 10:00:00.123456;2020-06-01 10:00:00",
        "U1;Frankfurt;3.1;D1;iOS;Map Viewed;2020-06-01 10:00:00;2020-06-01 10:00:00",
        "U1;Hamburg;3.1;D1;iOS;Map Viewed;2020-02-30 10:00:00;2020-06-01 10:00:00",
        "U1;Hamburg;3.1;D1;iOS;Map Viewed;2020-06-01T10:00:00;2020-06-01 10:00:00",
        "U1;Hamburg;3.1;D1;iOS;Map Viewed;2020-06-01 10:00:00.1234567;2020-06-01 10:00:00",
        "U1;Hamburg;3.1;D1;iOS;Map Viewed;NA;2020-06-01 10:00:00",
        "U1;Frankfurt;3.1;D1;iOS;Map Viewed;2020-06-01 10:00:00",
    ]
    parsed = load_jobs.parsed_export_lines(_lines(spark, texts))
    ok = {r["line_id"]: r for r in load_jobs.conform_rows(parsed).collect()}
    bad = {r["line_id"]: r["reason"] for r in load_jobs.conform_rejects_rows(parsed).collect()}
    assert list(ok) == [2]
    assert ok[2]["received_at"] == dt.datetime(2020, 6, 1, 10, 0, 0, 123456)
    assert bad == {3: "too_long", 4: "bad_time", 5: "bad_time", 6: "bad_time", 7: "bad_time", 8: "field_count"}


def test_row_hash_golden(spark):
    rows = [
        event("U1", "D1", "2020-06-01 10:00:00", "Application Opened", received="2020-06-01 10:00:01.12"),
        event("U1", "D1", "2020-06-01 10:00:00", 'a"b\\c,d', received="2020-06-01 10:00:01", zone=None,
              version=""),
    ]
    got = frame(spark, rows).select(record_text().alias("t"), row_hash().alias("h")).collect()
    assert got[0]["t"] == ('(U1,Hamburg,3.1.13,D1,D1,iOS,"Application Opened","2020-06-01 10:00:01.12",'
                           '"2020-06-01 10:00:00")')
    assert got[0]["h"] == "208baf2ececcd6c9cf1e52de76e4b8eb"
    assert got[1]["h"] == "5cbeaa112c9c65da25455277b16e887e"


def test_incremental_append_is_idempotent(spark, scratch_dir):
    rows = [event("U1", "D1", "2020-06-01 10:00:00", "Map Viewed"), event("U2", "D2", "2020-06-01 10:00:00", "X")]
    stored = frame(spark, rows[:1])
    batch = frame(spark, rows + rows).withColumn("col_hash", row_hash())
    target = f"{scratch_dir}/target"
    first, counts = load_jobs.incremental_append(batch, stored, target)
    assert first.count() == 1 and counts["batch_rows"] == 4 and counts["appended"] == 1
    again, counts = load_jobs.incremental_append(batch, stored, target)
    assert again.count() == 0 and counts["appended"] == 0


def test_drop_columns_rejects_unknown(spark):
    df = frame(spark, [event("U1", "D1", "2020-06-01 10:00:00", "Map Viewed")])
    assert load_jobs.drop_columns_of(df, []).columns == df.columns
    try:
        load_jobs.drop_columns_of(df, ["Received_At"])
    except ValueError:
        pass
    else:
        raise AssertionError("unknown column accepted")


def test_lines_split_outside_quotes_whatever_their_length(spark):
    long, doubled = "x;" * 500_000, '""' * 200_000
    # Made-up lines: quotes inside fields, an open quote, and very long quoted fields.
    cases = [
        ('a;"b;c";d', ["a", "b;c", "d"]),
        ('"ab"cd;e', ['"ab"cd', "e"]),
        ('"ab"c;d"e', ['"ab"c', 'd"e']),
        ('"ab"c;"d;e', ['"ab"c', '"d;e']),
        ('"say ""hi""";;', ['say "hi"', "", ""]),
        (f'1;"{long}";2', ["1", long, "2"]),
        (f'"{doubled}";2', ['"' * 200_000, "2"]),
    ]
    lines = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(cases)], "i int, line string")
    got = {r.i: r.fields for r in lines.select("i", split_fields(F.col("line")).alias("fields")).collect()}
    assert [got[i] == fields for i, (_, fields) in enumerate(cases)] == [True] * len(cases)


def test_append_restarts_after_a_write_that_stopped_midway(spark, scratch_dir):
    target = f"{scratch_dir}/events"
    (Path(target) / "load_id=stopped" / "_temporary").mkdir(parents=True)
    stored = frame(spark, [event("A", "D", "2020-06-01 10:00:00", "Map Viewed")])
    again = [event("A", "D", "2020-06-01 10:00:00", "Map Viewed"), *[event("B", "D", "2020-06-01 11:00:00", "Map Viewed")] * 2]
    batch = load_jobs.with_row_hash(frame(spark, again))
    appended, counts = load_jobs.incremental_append(batch, stored, target)
    assert appended.count() == 1
    assert counts == {"batch_rows": 3, "appended": 1, "already_stored": 1}
    _, counts = load_jobs.incremental_append(batch, stored, target)
    assert counts == {"batch_rows": 3, "appended": 0, "already_stored": 3}
