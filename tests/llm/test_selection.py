import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridelens.llm import mixing, resharding, top_k
from tests.llm.compare import assert_same_as_sql


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_nearest_vectors_match_their_sql(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    assert_same_as_sql(top_k.nearest_vectors(spark, folder), top_k.NEAREST_VECTORS_SQL, f"{folder}/embeddings.parquet")


def test_top_k_with_ties_and_odd_vectors(spark):
    rows = [(i, [0.5, float(i % 3)]) for i in range(1, 30)]
    rows += [(40, None), (41, [1.0, None]), (42, [float("nan"), 1.0]), (43, [float("inf"), 1.0]), (44, [1.0]), (None, [9.0, 9.0])]
    vectors = spark.createDataFrame(rows, "id long, v array<float>")
    found = top_k.top_k(vectors.filter("id IN (2, 3, 44)"), vectors, 4, rows=5).collect()
    best = {2: [5, 8, 11, 14], 3: [1, 2, 4, 5]}  # the score of 3 is the same with all
    assert {q: [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] for q in (2, 3)} == best
    assert len(found) == 8
    empty = spark.createDataFrame([(50, []), (51, []), (52, [])], vectors.schema).withColumn("lane", F.lit("extra"))
    empty = vectors.withColumn("lane", F.lit("extra")).unionByName(empty)
    found = top_k.top_k(empty.filter("id IN (2, 51)"), empty, 4, rows=5).collect()
    assert [(r.vec_id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 51] == [(50, 0), (52, 0)]
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 2] == best[2]
    large = spark.createDataFrame([(i, [1e6 * i, 1.0]) for i in range(4)], "id long, v array<double>")
    assert [r.vec_id for r in top_k.top_k(large.filter("id = 3"), large, 9).orderBy("rank").collect()] == [2, 1, 0]
    assert top_k.top_k(vectors.limit(0), vectors, 3).count() == top_k.top_k(vectors, vectors.limit(0), 3).count() == 0


def test_queries_are_not_broadcast(spark):
    vectors = spark.range(40).select("id", F.array(F.col("id").cast("float"), F.lit(1.0).cast("float")).alias("v"))
    plan = top_k.top_k(vectors.filter("id < 4"), vectors, 3)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Broadcast" not in plan


def test_cheapest_flow_matches_brute_force():
    rng = np.random.default_rng(1)
    for _ in range(20):
        supply, cost = rng.integers(0, 4, 3), rng.integers(0, 5, (3, 2))
        first = int(rng.integers(0, supply.sum() + 1))
        capacity = [first, int(supply.sum()) - first]
        flow = resharding.cheapest_flow(supply.tolist(), capacity, cost.tolist())
        sent = [[flow.get((i, j), 0) for j in range(2)] for i in range(3)]
        assert np.sum(sent, axis=1).tolist() == supply.tolist() and np.sum(sent, axis=0).tolist() == capacity
        ways = [w for w in itertools.product(*[range(s + 1) for s in supply]) if sum(w) == first]
        least = min(sum(x * c[0] + (s - x) * c[1] for x, s, c in zip(w, supply, cost, strict=True)) for w in ways)
        assert np.sum(np.array(sent) * cost) == least


def test_resharding_moves_only_the_surplus(make_documents):
    rows = [(i, "x" * 99, "en", "web") for i in range(4000)]
    documents = make_documents(rows + [(None, None, None, None)])
    old = F.when(F.col("doc_id") < 2400, 0).when(F.col("doc_id") < 3200, 1).otherwise(2)
    found = resharding.reshard(documents, old, [1.0, 0.6, 0.4]).collect()
    assert len(found) == 4001
    sizes = np.bincount([r.shard for r in found])
    assert np.abs(sizes - [2000, 1200, 800]).max() <= 8
    assert sum(r.shard != r.old_shard for r in found) <= 420
    assert resharding.reshard(documents.limit(0), old, [1.0, 1.0]).count() == 0


def test_shards_are_even_and_numbered(spark, data_root):
    rows = resharding.balanced_shards(spark, f"{data_root}/sf0.01").toPandas()
    shards = rows.groupby("shard")
    assert rows["doc_id"].is_unique and sorted(shards.groups) == list(range(8))
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards["slot"])
    assert shards["size"].sum().max() < 1.02 * shards["size"].sum().min()


def test_raking_meets_all_margins():
    rng = np.random.default_rng(4)
    codes = np.array(list(itertools.product(range(4), range(3))))
    tokens = rng.integers(50, 150, 12).astype(float)
    targets = [np.array([0.1, 0.2, 0.3, 0.4]), np.array([0.5, 0.25, 0.25])]
    chance = mixing.rake(tokens, codes, targets, keep=0.3)
    for margin, target in zip(codes.T, targets, strict=True):
        kept = np.bincount(margin, chance * tokens)
        assert np.allclose(kept / kept.sum(), target, atol=1e-4)
    assert chance.max() <= 1 and np.isclose((chance * tokens).sum(), 0.3 * tokens.sum(), rtol=1e-3)


def test_contradicting_targets_starve_no_cell():
    # Made-up cells (A, x), (A, y), (B, y): a fifth for A and four fifths for x can't both be had.
    codes, tokens = np.array([[0, 0], [0, 1], [1, 1]]), np.full(3, 100.0)
    chance = mixing.rake(tokens, codes, [np.array([0.2, 0.8]), np.array([0.8, 0.2])], keep=0.5)
    assert chance.min() >= 0.05 and chance.max() <= 1
    # A target of zero still keeps a value out.
    assert mixing.rake(tokens, codes, [np.array([1.0, 0.0]), np.array([0.5, 0.5])], keep=0.5)[2] == 0


def test_shares_reached_are_told(make_documents):
    documents = make_documents([(i, "the same words", "en", "big" if i % 10 else "small") for i in range(2000)])
    rows = mixing.reached_shares(mixing.mix_documents(documents, keep=0.3, topics=2), "source").collect()
    assert {r.source: (round(r.given, 2), round(r.wanted, 2), round(r.reached, 2)) for r in rows} == {
        "big": (0.9, 0.75, 0.75), "small": (0.1, 0.25, 0.25),
    }


def test_many_stored_cells_are_raked(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROUNDS", 2)
    rows = spark.range(120_000).select(
        F.col("id").alias("doc_id"), F.lit(5).alias("tokens"), F.col("id").cast("string").alias("source"), F.lit("en").alias("lang")
    )
    keys = {"source": "source_cell", "lang": "lang_cell"}
    rows = rows.withColumns({cell: mixing.cell_name(column) for column, cell in keys.items()})
    cells = mixing.count_cells(rows, list(keys.values()))
    weights = {cell: mixing.flattened_shares(cells, cell, 0.5) for cell in keys.values()}
    found = mixing.draw(rows, cells, weights, 0.5, 1).agg(F.count("*"), F.min("probability"), F.max("probability")).first()
    assert found[0] == 120_000 and found[1] == pytest.approx(0.5) and found[2] == pytest.approx(0.5)


def test_mixture_holds_back_large_sources(spark, make_documents, odd_documents):
    rows = [(i, f"some words {i}", ("en", "de")[i % 2], "big" if i % 10 else "small") for i in range(4000)]
    tokens = make_documents(rows).withColumn("tokens", F.lit(3))
    out = mixing.mix(tokens, {"source": {"big": 0.6, "small": 0.4}, "lang": {"en": 0.5, "de": 0.5}}, keep=0.2)
    kept = {r.source: r["count"] for r in out.filter("kept").groupBy("source").count().collect()}
    assert abs(kept["big"] - 480) < 70 and abs(kept["small"] - 320) < 50
    odd = mixing.mix_documents(odd_documents, topics=2).collect()
    assert len(odd) == 12 and all(0 <= r.probability <= 1 for r in odd)
    assert mixing.sample_mixture(odd_documents).columns == odd_documents.columns
    assert mixing.sample_mixture(odd_documents.limit(0)).count() == 0


def test_every_source_has_its_own_target(make_documents):
    documents = make_documents([(i, "the same words", "en", f"site {i % 1000}") for i in range(2000)])
    chances = [r.probability for r in mixing.mix_documents(documents, keep=0.5).collect()]
    assert len(chances) == 2000 and np.allclose(chances, 0.5, atol=1e-4)


def test_stored_cells_are_raked_like_those_in_memory(spark, monkeypatch):
    rows = [(i, 2 + i % 3, (None, "a", "b", "b")[i % 4], "en" if i % 5 else "de") for i in range(120)]
    rows = spark.createDataFrame(rows, "doc_id long, tokens long, source string, lang string")
    targets = {"source": {"a": 0.3, "b": 0.3, mixing.REST: 0.4}, "lang": {"en": 0.6, "de": 0.4}}
    whole = {r.doc_id: r.probability for r in mixing.mix(rows, targets, keep=0.3).collect()}
    monkeypatch.setattr(mixing, "CELLS_IN_MEMORY", 0)
    stored = {r.doc_id: r.probability for r in mixing.mix(rows, targets, keep=0.3).collect()}
    assert len(set(whole.values())) == 6 and stored == pytest.approx(whole, abs=1e-5)
