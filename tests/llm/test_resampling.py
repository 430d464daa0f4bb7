import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from ridelens.llm import resampling
from ridelens.llm.common import plain_words


def test_crcs_of_runs_follow_from_prefixes():
    rng = random.Random(1)
    for size in (0, 1, 2, 50):
        words = [rng.randbytes(rng.choice([1, 2, 7, 300])).replace(b" ", b"x") for _ in range(size)]
        runs = [b" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(size - n + 1)]
        assert resampling.run_crcs(words, 3).tolist() == [zlib.crc32(run) for run in runs]


def plain_sample(documents, target, longest, buckets, min_words, percent):
    """Weights, scores and ranks by counting every run of words as a string."""

    def features(text):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    source, wanted = [features(text) for _, text in documents], [features(text) for text in target]
    s, t = Counter(b for _, f in source for b in f), Counter(b for _, f in wanted for b in f)

    def ratio(b):
        return (t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))

    rows = []
    for (doc_id, _), (n_words, found) in zip(documents, source, strict=True):
        weight = sum(math.floor(1000 * math.log(ratio(b))) for b in found)
        digest = hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        noise = math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))
        rows.append([doc_id, len(found), weight, weight + noise, None, n_words])
    drawn = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(drawn[: len(drawn) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize("longest", [1, 2])
def test_same_sample_as_counting_strings(spark, odd_documents, longest):
    target = spark.createDataFrame([("The quick brown fox!",), (None,), ("überall FOX",)], "text string")
    found = resampling.importance_sample(
        odd_documents, target, percent=60, longest=longest, buckets=97, min_words=3
    ).collect()
    documents = [(r.doc_id, r.text) for r in odd_documents.collect()]
    wanted = plain_sample(documents, [r.text for r in target.collect()], longest, 97, 3, 60)
    assert sorted(map(tuple, found), key=str) == wanted
    assert [r for r in found if r.rank == 1]


def test_empty_tables(odd_documents):
    nothing = odd_documents.limit(0)
    assert resampling.importance_sample(nothing, odd_documents).count() == 0
    assert resampling.importance_sample(odd_documents, nothing).count() == odd_documents.count()


def test_draws_documents_like_the_target(spark, make_documents):
    # Made-up texts: one in five is about boats.
    rng = random.Random(3)
    boats, other = "sail harbour anchor keel mast".split(), "field tractor barn wheat plough".split()
    rows = [(i, " ".join(rng.choices(boats if i % 5 == 0 else other, k=30)), "en", "web") for i in range(200)]
    drawn = resampling.drawn_documents(make_documents(rows), make_documents([(1, " ".join(boats * 20), "en", "web")]))
    assert drawn.columns == make_documents(rows).columns
    ids = [r.doc_id for r in drawn.collect()]
    assert len(ids) == 20 and all(i % 5 == 0 for i in ids)


def test_words_of_plain_text():
    assert plain_words("Ab-c_D é7 x\n".encode()) == [b"ab", b"c", b"d", "é7 x".encode()]
