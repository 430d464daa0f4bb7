"""Loading delimited files into tables of any schema."""

import csv
import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import types as T

from ridelens.plans import load_jobs
from ridelens.operators.validate import stored_schema
from ridelens.sinks import tables
from ridelens.sources.text_files import read_text_lines, read_text_records

# A made-up table of repairs.
REPAIRS = T.StructType(
    [
        T.StructField("repair_id", T.LongType(), False),
        T.StructField("part", T.VarcharType(8), False),
        T.StructField("note", T.StringType()),
        T.StructField("cost", T.DecimalType(8, 2)),
        T.StructField("day", T.DateType()),
        T.StructField("done_at", T.TimestampNTZType()),
    ]
)


def _texts(rng, n):
    pieces = ["a", "|", '"', "\n", "\n\n", "ü", " ", "x" * 40]
    return [["".join(rng.choices(pieces, k=rng.randrange(8))) for _ in range(3)] for _ in range(n)]


def test_records_span_lines_whatever_pieces_are_read(spark, scratch_dir):
    rng, rows = random.Random(4), {}
    source = Path(scratch_dir) / "in"
    source.mkdir()
    for name, n in {"a.txt": 120, "b.txt": 1, "c.txt": 60}.items():
        rows[name] = [["one", "two", "three"], *_texts(rng, n)]
        if name == "c.txt":
            rows[name][30][1] = "long\nrecord\n" * 300
        with open(source / name, "w", encoding="utf-8", newline="") as file:
            csv.writer(file, delimiter="|", quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(rows[name])
    wanted = {name: sorted('"' + '"|"'.join(f.replace('"', '""') for f in row) + '"' for row in found[1:]) for name, found in rows.items()}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    batch = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for piece, lines in (("100", 3), ("777", 1000), ("10m", 7)):
            spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", lines)
            found = {name: [] for name in rows}
            for row in read_text_records(spark, str(source), header=True).collect():
                found[row.file_name].append(row.line)
            assert {name: sorted(lines) for name, lines in found.items()} == wanted
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)


@pytest.mark.parametrize("sep", ["|", "\t", "^", "]", ";"])
def test_a_table_of_any_schema_is_loaded(spark, scratch_dir, sep):
    good = ["7", f'"a{sep}b"', '"two\nlines ""here"""', "12.50", "2020-06-01", "2020-06-01 10:00:00.5"]
    bad = {
        "field_count": ["8", "a"],
        "missing_value": ["8", "NULL", "", "", "", ""],
        "bad_value": ["eight", "a", "", "", "", ""],
        "too_long": ["8", "123456789", "", "", "", ""],
        "bad_time": ["8", "a", "", "", "", "yesterday"],
    }
    lines = [sep.join(REPAIRS.fieldNames()), sep.join(good), *map(sep.join, bad.values()), sep.join(["9", "b", "", "", "", ""])]
    source = Path(scratch_dir) / "repairs.txt"
    source.write_text("\n".join(lines) + "\n", encoding="utf-8")
    target = f"{scratch_dir}/repairs"
    result = load_jobs.load_table(spark, str(source), REPAIRS, target, f"{scratch_dir}/bad", sep)
    assert result.counts == {"read": 7, "accepted": 2, "rejected": 5}
    stored = tables.read_appended(spark, target, schema=result.accepted.schema).orderBy("repair_id").collect()
    assert [tuple(map(str, r)) for r in stored] == [
        ("7", f"a{sep}b", 'two\nlines "here"', "12.50", "2020-06-01", "2020-06-01 10:00:00.500000"),
        ("9", "b", "None", "None", "None", "None"),
    ]
    assert stored[0].done_at == dt.datetime(2020, 6, 1, 10, 0, 0, 500_000)
    rejected = {r.reason: (r.file_name, r.record) for r in spark.read.parquet(result.quarantine_path).collect()}
    assert rejected == {reason: ("repairs.txt", sep.join(fields)) for reason, fields in bad.items()}


def test_a_load_can_be_refused_as_a_whole(spark, scratch_dir):
    source = Path(scratch_dir) / "repairs.txt"
    source.write_text("1;a;;;;\nbad\n", encoding="utf-8")
    target = f"{scratch_dir}/repairs"
    with pytest.raises(load_jobs.LoadRefused):
        load_jobs.load_table(spark, str(source), REPAIRS, target, f"{scratch_dir}/bad", header=False, refuse=True)
    assert tables.read_appended(spark, target, schema=stored_schema(REPAIRS)).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/bad").count() == 1


def test_a_single_file_keeps_its_name(spark, scratch_dir):
    source = Path(scratch_dir) / "day 1.txt"
    source.write_text("x\n")
    assert [tuple(r) for r in read_text_lines(spark, str(source)).collect()] == [("day 1.txt", "x")]
