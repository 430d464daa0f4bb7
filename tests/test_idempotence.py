from ridelens.functions.hashing import with_row_hash
from ridelens.operators.fixes import apply_fixes
from ridelens.plans import maintenance_jobs
from ridelens.sinks import tables
from tests.fixtures import event, frame, ts


def test_hash_backfill_keeps_existing_and_is_stable(spark):
    rows = [event("U1", "D1", "2020-06-01 10:00:00", "Map Viewed"), event(None, None, "2020-06-01 10:00:00", None)]
    once = with_row_hash(frame(spark, rows))
    twice = with_row_hash(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    kept = with_row_hash(once.withColumn("col_hash", once["col_hash"].substr(1, 4)))
    assert all(len(r["col_hash"]) == 4 for r in kept.collect())


def test_fixes_latest_wins_and_rerun_is_stable(spark, scratch_dir):
    rows = [
        event("U1", "D1", "2020-06-01 10:00:00", "Map Viewed", zone="Berlin"),
        event("U1", "D1", "2020-06-01 10:00:00", "Map Viewed", zone="Berlin"),
        event("U2", None, "2020-06-01 11:00:00", None, zone="Paris"),
        event("U3", "D3", "2020-06-01 12:00:00", "Map Viewed", zone="Rome"),
    ]
    events = frame(spark, rows)
    fixes = spark.createDataFrame(
        [
            (1, "update", "U1", "D1", "Map Viewed", ts("2020-06-01 10:00:00"), "Hamburg", "9.9", "iOS", ts("2020-07-01 00:00:00")),
            (2, "update", "U1", "D1", "Map Viewed", ts("2020-06-01 10:00:00"), None, "9.9", "iOS", ts("2020-07-02 00:00:00")),
            (3, "delete", "U2", None, None, ts("2020-06-01 11:00:00"), None, None, None, ts("2020-07-01 00:00:00")),
            (4, "delete", "u3", "D3", "Map Viewed", ts("2020-06-01 12:00:00"), None, None, None, ts("2020-07-01 00:00:00")),
        ],
        "fix_id bigint, op string, anonymous_id string, context_device_id string, event_name string, "
        "created_at timestamp_ntz, business_zoned string, context_app_version string, context_os_name string, "
        "issued_at timestamp_ntz",
    )
    once = apply_fixes(events, fixes)
    got = sorted(((r["anonymous_id"], r["business_zoned"], r["context_app_version"]) for r in once.collect()), key=repr)
    # The later update (zone NULL) wins for both copies; the NULL-keyed delete matches; case matters for U3.
    assert got == sorted([("U1", None, "9.9"), ("U1", None, "9.9"), ("U3", "Rome", "3.1.13")], key=repr)
    twice = apply_fixes(once, fixes)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    # Stored in files of one user each; the fixes touch the first two.
    stored = tables.write_version(events.repartitionByRange(3, "anonymous_id"), f"{scratch_dir}/v 0")
    fixed = maintenance_jobs.fix_version(stored, fixes, f"{scratch_dir}/v 1")
    assert sorted(map(tuple, fixed.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    before, after = set(stored.inputFiles()), set(fixed.inputFiles())
    assert len(before) == 3 and len(before & after) == 1
    counts = spark.read.parquet(f"{scratch_dir}/v 1/counts").first()
    assert (counts["rows_updated"], counts["rows_deleted"], counts["fixes_unmatched"]) == (2, 1, 1)
    # The same fixes again leave the deleted row's request without a row.
    again = maintenance_jobs.fix_version(fixed, fixes, f"{scratch_dir}/v 2")
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
    assert spark.read.parquet(f"{scratch_dir}/v 2/counts").first()["fixes_unmatched"] == 2
    nothing = maintenance_jobs.fix_version(fixed, fixes.limit(0), f"{scratch_dir}/v 3")
    assert nothing.inputFiles() == fixed.inputFiles()
