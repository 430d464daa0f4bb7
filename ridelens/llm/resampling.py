"""Sample documents so that their words are distributed like those of a target collection.

Words and runs of words are hashed into buckets.  A document's weight tells how
much likelier its buckets are in the target than in the whole table; adding
Gumbel noise to the weights and taking the highest sums draws documents without
replacement, each with a chance in proportion to its likelihood ratio.

The hash of a run of words is the CRC-32 of its text.  Each document is scanned
once for the CRCs of its prefixes; the CRC of any run follows from two of them,
as moving a CRC over ``n`` more bytes is a linear map over GF(2).
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ridelens.llm.common import plain_words, saved
from ridelens.sources.parquet import read_table

SPACE = zlib.crc32(b" ")


def _moved(crcs: np.ndarray, step: np.ndarray) -> np.ndarray:
    """CRCs moved on by the number of bytes that ``step`` stands for."""
    return step[0][crcs & 255] ^ step[1][crcs >> 8 & 255] ^ step[2][crcs >> 16 & 255] ^ step[3][crcs >> 24]


def _steps() -> list[np.ndarray]:
    """For 1, 2, 4, 8 ... bytes: where each value of each of a CRC's four bytes moves."""
    zero = zlib.crc32(b"\0")
    one = [[zlib.crc32(b"\0", value << shift) ^ zero for value in range(256)] for shift in (0, 8, 16, 24)]
    return list(accumulate(range(30), lambda step, _: _moved(step, step), initial=np.array(one, np.uint32)))


STEPS = _steps()


def run_crcs(words: list[bytes], longest: int) -> np.ndarray:
    """CRC-32 of every run of 1 to ``longest`` consecutive words, joined by one space."""
    # Prefixes end behind a word; each word brings the space before it.
    prefixes = np.fromiter(
        accumulate(words, lambda crc, word: zlib.crc32(b" " + word, crc), initial=0), np.uint32, len(words) + 1
    )
    ends = np.cumsum([0, *(len(word) + 1 for word in words)])
    starts = _moved(prefixes, STEPS[0]) ^ np.uint32(SPACE)
    found = []
    for n in range(1, min(longest, len(words)) + 1):
        before, lengths = starts[:-n], ends[n:] - ends[:-n] - 1
        for i in range(int(lengths.max()).bit_length()):
            before = np.where(lengths >> i & 1, _moved(before, STEPS[i]), before)
        found.append(prefixes[n:] ^ before)
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def hashed_features(documents: DataFrame, longest: int, buckets: int) -> DataFrame:
    """``doc_id``, ``n_words`` and the bucket of every feature, repeats included, as the list ``features``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, features = [], []
            for text in batch.column(1):
                words = plain_words(text.as_py() or b"")
                n_words.append(len(words))
                features.append((run_crcs(words, longest) % np.uint32(buckets)).astype(np.int32))
            ends = np.cumsum([0, *map(len, features)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(ends, np.concatenate(features)) if features else pa.array([], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_words, pa.int64()), lists], ["doc_id", "n_words", "features"]
            )

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(run, "doc_id long, n_words long, features array<int>")


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """Number of features in each bucket; at most one row per bucket reaches the Spark driver."""
    counts = np.zeros(buckets)
    for row in features.select(F.explode("features").alias("bucket")).groupBy("bucket").count().collect():
        counts[row.bucket] = row["count"]
    return counts


def bucket_gains(target: np.ndarray, source: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the source, each count plus one."""
    n, target_total, source_total = len(source), target.sum(), source.sum()
    ratios = (target + 1) * (source_total + n) / ((source + 1) * (target_total + n))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def weighted(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the sum of the gains of the document's features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            sums = np.concatenate([[0], np.cumsum(gains[lists.flatten().to_numpy()])])
            columns = [batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)), pa.array(np.diff(sums[ends]))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return features.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def ranked(rows: DataFrame, highest: str) -> DataFrame:
    """Number ``rows`` from 1 in the column ``rank``: highest values first, ties by ``doc_id``.

    Rows are sorted across all tasks and numbered within their partition, which
    starts where the one before it ends.
    """
    order = [F.desc(highest), F.asc_nulls_last("doc_id")]
    in_part = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1)) + 1
    placed = rows.orderBy(*order).select("*", F.spark_partition_id().alias("part"), in_part.alias("place"))
    placed = saved(placed, "ranked-rows")
    sizes = placed.groupBy("part").agg(F.count("*").alias("n"))
    # One row per partition of the sort.
    starts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("start"))
    return placed.join(F.broadcast(starts), "part").select(*rows.columns, (F.col("start") + F.col("place")).alias("rank"))


def importance_sample(
    documents: DataFrame,
    target: DataFrame,
    percent: int = 10,
    longest: int = 1,
    buckets: int = 10_000,
    min_words: int = 20,
    seed: int = 2024,
) -> DataFrame:
    """Return ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` for every row of ``documents``.

    ``target`` is a table with a ``text`` column.  Of the documents with at
    least ``min_words`` words, ``percent`` percent are drawn and carry a rank;
    it is null for all others.  Noise depends on ``seed`` and the id only.  A
    null or empty text has no features and weight 0.  Rows without an id share
    their noise and come last among equal scores; repeated rows all count, and
    may be drawn each.  An empty target is a uniform one.
    """
    features = saved(hashed_features(documents, longest, buckets), "features")
    wanted = hashed_features(target.select(F.lit(None).alias("doc_id"), "text"), longest, buckets)
    gains = bucket_gains(bucket_counts(wanted, buckets), bucket_counts(features, buckets))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = saved(weighted(features, gains).withColumn("score", F.col("weight") + noise), "scored-documents")
    enough = F.col("n_words") >= min_words
    drawn = scored.filter(enough).count() * percent // 100
    rows = ranked(scored.filter(enough), "score").withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    rest = scored.filter(~enough).withColumn("rank", F.lit(None).cast("long"))
    return rows.unionByName(rest).drop("n_words")


def drawn_documents(documents: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The documents that `importance_sample` draws, with all their columns; rows that share an id are drawn together."""
    drawn = importance_sample(documents, target, **options).filter("rank IS NOT NULL").select("doc_id").distinct()
    return documents.join(drawn, "doc_id", "left_semi").select(*documents.columns)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, preferring those whose words are distributed like the benchmark's."""
    return importance_sample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
