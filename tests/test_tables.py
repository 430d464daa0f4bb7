import glob
import os

from ridelens.plans import maintenance_jobs
from ridelens.sinks import tables
from tests.fixtures import event, frame


def test_export_csv_round_trip(spark, scratch_dir):
    # Made-up rows for the test: quotes, commas, a line break, spaces, empty text and NULLs.
    rows = [
        event("U1", "D1", "2020-06-01 10:00:00.5", 'say "hi", then\nleave'),
        event("U2", None, "2020-06-01 09:00:00", "  padded  ", zone=None, version=""),
        event("U2", None, "2020-06-01 09:00:00", "  padded  ", zone=None, version=""),
    ]
    df = frame(spark, rows)
    out = os.path.join(scratch_dir, "csv")
    back = tables.export_csv(df, out, ["created_at", "received_at", "anonymous_id", "business_zoned",
                                        "context_app_version", "context_device_id", "context_os_name", "event_name"])
    got = sorted((tuple(r) for r in back.collect()), key=lambda r: r[0])
    assert [r[0] for r in got] == [0, 1, 2]
    assert got[2][1:] == tuple(rows[0][c] for c in df.columns)
    assert got[0][1:] == tuple(rows[1][c] for c in df.columns)
    header = open(sorted(glob.glob(os.path.join(out, "part-*")))[0]).readline()
    assert header.startswith('"",anonymous_id,')


def test_clustered_table_is_bucketed(spark, scratch_dir):
    rows = [event(f"U{i % 7}", f"D{i % 3}", f"2020-06-0{1 + i % 3} 10:{i % 60:02d}:00", "Map Viewed") for i in range(200)]
    t = maintenance_jobs.write_clustered_table(frame(spark, rows), os.path.join(scratch_dir, "t"), "bucket_test", 4)
    assert t.count() == 200
    desc = {r[0]: r[1] for r in spark.sql("DESCRIBE EXTENDED bucket_test").collect()}
    assert desc.get("Num Buckets") == "4"
    joined = t.alias("a").join(t.alias("b"), ["anonymous_key", "device_key"])
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan.split("== Initial Plan ==")[-1], plan
    # A file's Bloom filter is as large as its few rows need, not a megabyte.
    files = glob.glob(os.path.join(scratch_dir, "t", "*", "*.parquet"))
    assert files and max(map(os.path.getsize, files)) < 100_000
