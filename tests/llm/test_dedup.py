import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ridelens.llm import exact_dedup, line_dedup, simhash
from tests.llm.compare import assert_same_as_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (line_dedup.unrepeated_lines, line_dedup.UNREPEATED_LINES_SQL),
        (exact_dedup.text_copies, exact_dedup.TEXT_COPIES_SQL),
    ],
)
@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_queries_match_their_sql(spark, data_root, query, sql, tables):
    assert_same_as_sql(query(spark, f"{data_root}/{tables}"), sql, f"{data_root}/{tables}/documents.parquet")


def test_repeated_lines_stay_in_the_first_document(odd_documents):
    out = {r.doc_id: r for r in line_dedup.drop_repeated_lines(odd_documents).collect()}
    assert out[7].kept_text.endswith("\nLine that is repeated")
    assert (out[8].kept_text, out[8].n_lines, out[8].n_dropped) == ("Ärger\nshort\nshort", 4, 1)
    assert out[None].kept_text == "und mehr"
    assert (out[4].kept_text, out[4].n_lines) == ("", 1)
    assert out[6].kept_text == "   \n\t\n"


def test_rice_code_round_trip():
    rng = np.random.default_rng(3)
    for size in (0, 1, 2, 1000):
        for top in (10**6, 2**63):
            values = np.unique(rng.integers(0, top, size).astype(np.uint64))
            assert np.array_equal(exact_dedup.rice_decode(exact_dedup.rice_encode(values)), values)


def test_copies_across_small_blocks_are_suspects(make_documents):
    rows = [(i, f"text {i % 40}" if i < 80 else f"own {i}", "en", "web") for i in range(200)]
    marked = exact_dedup.mark_suspects(make_documents(rows).repartition(7), owners=5, block_rows=9).collect()
    assert {r.doc_id for r in marked if r.suspect} == set(range(80))
    assert len(marked) == 200


def test_partitions_with_the_same_rows_are_copies(make_documents):
    once = make_documents([(i, f"own {i}", "en", "web") for i in range(20)])
    twice = once.unionByName(once)
    assert {(r.keep_id == r.doc_id, r.group_size) for r in exact_dedup.find_copies(twice).collect()} == {(True, 2)}
    assert sorted(r.doc_id for r in exact_dedup.drop_copies(twice).collect()) == list(range(20))


def test_a_full_filter_changes_no_result(odd_documents, monkeypatch):
    assert [exact_dedup._filter_digits(n) for n in (0, 10**6, 10**9)] == [5, 6, 7]
    wanted = sorted(exact_dedup.find_copies(odd_documents).collect(), key=str)
    monkeypatch.setattr(exact_dedup, "LEAST_DIGITS", 1)
    monkeypatch.setattr(exact_dedup, "MOST_DIGITS", 1)
    assert sorted(exact_dedup.find_copies(odd_documents).collect(), key=str) == wanted


def test_one_document_of_each_text_stays(odd_documents):
    kept = exact_dedup.drop_copies(odd_documents)
    assert kept.columns == odd_documents.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 5, 6, 7, 8, 10, 11]
    groups = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(odd_documents).collect()}
    assert groups[1] == (2, 2, False) and groups[4] == (5, 2, False) and groups[8] == (8, 2, True)


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_brute_force(spark, make_documents):
    rng = random.Random(5)
    texts = ["", "one", "Two words", "È É words A B"]
    base = [rng.choice("alpha beta gamma delta epsilon".split()) + str(rng.randrange(99)) for _ in range(300)]
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randrange(6)):
            words[rng.randrange(300)] = "changed"
        texts.append(" ".join(words))
    ids = list(range(len(texts)))
    prints = [plain_fingerprint(t) for t in texts]
    component = dict(zip(ids, ids, strict=True))
    for _ in ids:
        for a in ids:
            for b in ids:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    component[a] = component[b] = min(component[a], component[b])
    rows = make_documents([(i, t, "en", "web") for i, t in zip(ids, texts, strict=True)])
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(rows).collect()}
    assert found == {i: (f"{prints[i]:016x}", component[i]) for i in ids}


@pytest.mark.parametrize("max_bits", [0, 1, 3, 4, 7])
def test_each_near_pair_comes_out_once(spark, max_bits):
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(30)}
    for value in list(values):
        values.add(value ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(1, 9))))
    signed = sorted(v - 2**64 if v >= 2**63 else v for v in values)
    pairs = simhash.near_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), max_bits).collect()
    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) % 2**64).bit_count() <= max_bits]
    assert sorted((r.src, r.dst) for r in pairs) == near


def test_fingerprint_index_is_not_broadcast(spark):
    prints = spark.range(50).select(F.xxhash64("id").alias("fingerprint"))
    plan = simhash.near_pairs(prints, 4)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_odd_rows_near_dedup(odd_documents):
    kept = {r.doc_id for r in simhash.drop_near_duplicates(odd_documents).collect()}
    assert 1 in kept and None in kept and not {2, 5, 6} & kept


def test_empty_tables(odd_documents):
    none = odd_documents.limit(0)
    assert line_dedup.drop_repeated_lines(none).count() == 0
    assert exact_dedup.find_copies(none).count() == exact_dedup.drop_copies(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0


def test_digest_is_of_the_lower_cased_text(make_documents):
    row = exact_dedup.find_copies(make_documents([(1, "ÉCOLE Abc", "fr", "web")])).first()
    assert row.text_sha256 == hashlib.sha256("École abc".encode()).hexdigest()
