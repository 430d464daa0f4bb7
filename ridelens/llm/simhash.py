"""Near-duplicate documents by SimHash fingerprints a few bits apart.

A fingerprint is the bitwise majority over the hashes of a text's word
shingles.  Two fingerprints at most ``d`` bits apart, cut into ``d // 2 + 1``
segments, have one segment that differs by at most one bit.  So each
fingerprint is indexed once per bit, by the bit's segment with that bit left
out; fingerprints that share such an entry are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ridelens.llm.common import LAST_ID, lookup, saved
from ridelens.operators.identity import connected_components
from ridelens.runtime import ensure_checkpoint_dir
from ridelens.sources.parquet import read_table

#: Hashes counted at a time, to bound the memory that a very long text takes.
HASHES_AT_ONCE = 100_000


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of a UTF-8 text; 0 if it has no word.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text of
    fewer words than a shingle has is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    width = min(shingle_words, len(words))
    starts, stops = [0, *ends][: len(words) - width + 1], ends[width - 1 :]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), HASHES_AT_ONCE):
        spans = zip(starts[i : i + HASHES_AT_ONCE], stops[i : i + HASHES_AT_ONCE], strict=True)
        hashes = b"".join([xxhash.xxh64_digest(line[a : b - 1], 42) for a, b in spans])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed 64-bit number) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast("binary").to_pylist()
            prints = np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and length of each segment."""
    n = max_bits // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _signed(bits: int) -> Column:
    return F.lit(bits - 2**64 if bits >= 2**63 else bits).cast("long")


def near_pairs(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``src`` < ``dst`` of the distinct values in ``fingerprint`` that differ by at most ``max_bits`` bits.

    Two values can share many index entries; only the first shared one yields
    the pair, so each pair comes out once.
    """
    value, entries = F.col("fingerprint"), []
    for start, length in _segments(max_bits):
        for bit in range(start, start + length):
            rest = value.bitwiseAND(_signed(((1 << length) - 1 << start) & ~(1 << bit)))
            entries.append(F.struct(F.lit(bit).alias("bit"), rest.alias("rest")))
    index = prints.select("fingerprint", F.inline(F.array(*entries)))
    a, b = index.withColumnRenamed("fingerprint", "src"), index.withColumnRenamed("fingerprint", "dst")

    differs, first = F.col("src").bitwiseXOR(F.col("dst")), F.lit(None).cast("long")
    for start, length in reversed(_segments(max_bits)):
        part = differs.bitwiseAND(_signed((1 << length) - 1 << start))
        left_out = F.when(part == 0, _signed(1 << start)).otherwise(part)
        first = F.when(F.bit_count(part) <= 1, left_out).otherwise(first)
    near = (
        (F.col("src") < F.col("dst"))
        & (F.bit_count(differs) <= max_bits)
        & (F.expr("shiftleft(1L, x.bit)") == first)
    )
    a, b = a.alias("x"), b.alias("y")
    same = (F.col("x.bit") == F.col("y.bit")) & (F.col("x.rest") == F.col("y.rest"))
    # Spark judges the index by the values that it is made from, a 64th of its rows, and would broadcast it.
    return a.join(b.hint("merge"), same & near).select("src", "dst")


def near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row.

    A component holds all documents reachable over links of at most
    ``max_bits`` differing bits and is named by its smallest id.  Documents
    with equal fingerprints are always together, those without words (null,
    empty) included.  Rows without an id come last; a component of such rows
    alone has no name.  Repeated rows get equal results.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    prints = saved(fingerprints(documents, shingle_words), "fingerprints")
    classes = prints.groupBy("fingerprint").agg(
        F.min(F.coalesce("doc_id", F.lit(LAST_ID))).alias("first_id"), F.count("*").alias("n")
    )
    classes = saved(classes, "fingerprint-classes")
    links = saved(near_pairs(classes, max_bits), "fingerprint-links")
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    linked = connected_components(nodes, links).withColumnRenamed("node", "fingerprint")
    linked = saved(linked.join(classes.drop("n"), "fingerprint"), "linked-classes")
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(names, "component").select("fingerprint", "component_id")
    named = classes.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id"), "n"
    )
    found = lookup(prints, saved(named, "named-classes"), ["fingerprint"], "n")
    return found.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.when(F.col("component_id") != LAST_ID, F.col("component_id")).alias("component_id"),
    )


def drop_near_duplicates(documents: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep the document with the smallest id of each component, with all its columns.

    Rows without an id always stay.
    """
    found = near_duplicates(documents, shingle_words, max_bits)
    extra = found.filter("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(extra, "doc_id", "left_anti").select(*documents.columns)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the component of near copies that it belongs to."""
    return near_duplicates(read_table(spark, folder, "documents"))
