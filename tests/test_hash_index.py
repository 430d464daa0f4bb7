import os

from ridelens.functions.hashing import with_row_hash
from ridelens.plans import load_jobs
from ridelens.sinks import hash_index, tables
from tests.fixtures import event, frame


def _hashes(rows):
    return sorted(r.col_hash for r in rows.collect())


def test_batches_match_the_index_like_the_table(spark, data_root, scratch_dir):
    stored = spark.read.parquet(f"{data_root}/sf0.001/mobile_events.parquet")
    batch = with_row_hash(load_jobs.conform(spark, f"{data_root}/sf0.001")).select(*load_jobs.HASHED)
    plain, plain_counts = load_jobs.incremental_append(batch, stored, f"{scratch_dir}/a")
    index = f"{scratch_dir}/index"
    indexed, counts = load_jobs.incremental_append(batch, stored, f"{scratch_dir}/b", index)
    assert _hashes(indexed) == _hashes(plain) and counts == plain_counts
    # The second run indexes what the first appended, also if it stopped before doing so.
    again, counts = load_jobs.incremental_append(batch, stored, f"{scratch_dir}/b", index)
    assert again.count() == 0 and counts["already_stored"] == counts["batch_rows"]


def test_a_small_batch_reads_few_stored_hashes(spark, scratch_dir):
    days = [event(f"U{i}", "D", f"2020-06-{day:02} 10:00:00", "Map Viewed") for day in range(1, 31) for i in range(5)]
    stored, index = with_row_hash(frame(spark, days)), os.path.join(scratch_dir, "index")
    hash_index.add_hashes(stored, index, "stored")
    assert len(tables.load_ids(spark, index)) == 1
    batch = with_row_hash(frame(spark, [days[7], days[8], event("New", "D", "2020-06-02 10:00:00", "Map Viewed")]))
    assert _hashes(hash_index.known_hashes(batch, index)) == _hashes(with_row_hash(frame(spark, days[7:9])))
    read = hash_index.stored_days(spark, index, [r.created_at.date() for r in batch.collect()])
    assert read.count() == 5
    assert hash_index.known_hashes(batch, index, without_load="stored").count() == 0


def test_hashes_of_a_batch_are_not_broadcast(spark, scratch_dir):
    stored, index = with_row_hash(frame(spark, [event("U", "D", "2020-06-01 10:00:00", "Map Viewed")])), f"{scratch_dir}/index"
    hash_index.add_hashes(stored, index, "stored")
    found = hash_index.known_hashes(stored, index)
    assert _hashes(found) == _hashes(stored)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [digest" in plan and "BroadcastHashJoin [digest" not in plan, plan
