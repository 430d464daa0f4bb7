"""Find documents with equal texts while shuffling only the texts that may repeat.

1. Each input partition hashes its texts, sorts the distinct hashes and sends
   every *owner* (a range of hash values) its share, Golomb-Rice coded: a few
   bits per hash above the information-theoretic minimum.
2. Owners decode the lists and answer each sender with a bitmap of the hashes
   that other senders hold as well.
3. Only documents marked that way (or repeated within their own partition) are
   suspects.  Their texts are shuffled and compared byte by byte.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ridelens.llm.common import ascii_lower, lookup, saved
from ridelens.sources.parquet import read_table

#: The suspects' filter has 8 bits or more per suspect, but between 2**20 and 2**28: at most 4 million rows to broadcast.
BITS_PER_SUSPECT, LEAST_DIGITS, MOST_DIGITS = 8, 5, 7

#: What `text_copies` returns, in DuckDB SQL over the view `documents`.
TEXT_COPIES_SQL = """
WITH texts AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY text)
"""


def rice_encode(values: np.ndarray) -> bytes:
    """Golomb-Rice code of sorted, distinct unsigned 64-bit values."""
    if not len(values):
        return b""
    gaps = np.diff(values, prepend=np.uint64(0))
    low_bits = max(0, (int(values[-1]) // len(values)).bit_length() - 1)
    quotients = (gaps >> np.uint64(low_bits)).astype(np.int64)
    unary = np.zeros(int(quotients.sum()) + len(values), np.uint8)
    unary[np.cumsum(quotients + 1) - 1] = 1
    low = np.unpackbits(gaps.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)[:, 64 - low_bits :]
    head = np.array([len(values), low_bits, len(unary)], "<u4").tobytes()
    return head + np.packbits(unary).tobytes() + np.packbits(low).tobytes()


def rice_decode(code: bytes) -> np.ndarray:
    """The values that `rice_encode` was given."""
    if not code:
        return np.empty(0, np.uint64)
    n, low_bits, unary_bits = np.frombuffer(code, "<u4", 3).tolist()
    body = np.frombuffer(code, np.uint8, offset=12)
    unary_bytes = -(-unary_bits // 8)
    ends = np.flatnonzero(np.unpackbits(body[:unary_bytes], count=unary_bits))
    quotients = np.diff(ends, prepend=-1) - 1
    bits = np.zeros((n, 64), np.uint8)
    bits[:, 64 - low_bits :] = np.unpackbits(body[unary_bytes:], count=n * low_bits).reshape(n, low_bits)
    low = np.packbits(bits, axis=1).view(">u8").ravel().astype(np.uint64)
    return np.cumsum((quotients.astype(np.uint64) << np.uint64(low_bits)) + low, dtype=np.uint64)


def _hashes(digests: bytes) -> np.ndarray:
    """The first 8 bytes of each 32-byte digest, as numbers."""
    return np.frombuffer(digests, ">u8").reshape(-1, 4)[:, 0].astype(np.uint64)


def _shares(hashes: np.ndarray, owners: int) -> tuple[np.ndarray, np.ndarray]:
    """Each sorted hash's owner and its offset within the owner's range."""
    owner = ((hashes >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)
    start = -(-(owner.astype(np.int64) << 32) // owners)
    return owner.astype(np.int64), hashes - (start.astype(np.uint64) << np.uint64(32))


def _sender_blocks(documents: DataFrame, owners: int, block_rows: int) -> DataFrame:
    """One row per up to ``block_rows`` documents of a partition: ids, digests and the coded hashes per owner."""

    def block(ids: list, digests: list[bytes]) -> pa.RecordBatch:
        joined = b"".join(digests)
        owner, offset = _shares(np.unique(_hashes(joined)), owners)
        present, starts = np.unique(owner, return_index=True)
        codes = [
            {"owner": int(o), "code": rice_encode(part)}
            for o, part in zip(present, np.split(offset, starts[1:]), strict=True)
        ]
        # Not named by content: partitions with the same rows are senders of their own.
        return pa.RecordBatch.from_pylist(
            [{"block": uuid.uuid4().hex, "ids": ids, "digests": joined, "codes": codes}], schema=schema
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, digests = [], []
        for batch in batches:
            ids += batch.column(0).to_pylist()
            digests += [hashlib.sha256((t or b"").lower()).digest() for t in batch.column(1).cast("binary").to_pylist()]
            if len(ids) >= block_rows:
                yield block(ids, digests)
                ids, digests = [], []
        if ids:
            yield block(ids, digests)

    code = pa.struct([("owner", pa.int32()), ("code", pa.binary())])
    schema = pa.schema(
        [("block", pa.string()), ("ids", pa.list_(pa.int64())), ("digests", pa.binary()), ("codes", pa.list_(code))]
    )
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "block string, ids array<long>, digests binary, codes array<struct<owner: int, code: binary>>"
    )


def _answer(pdf: pd.DataFrame) -> pd.DataFrame:
    """An owner's bitmaps: for each sender, which of its hashes other senders hold too."""
    lists = [rice_decode(code) for code in pdf["code"]]
    _, where, counts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    flags = np.split(counts[where] > 1, np.cumsum([len(x) for x in lists])[:-1])
    return pd.DataFrame(
        {"block": pdf["block"], "owner": pdf["owner"], "bitmap": [np.packbits(f).tobytes() for f in flags]}
    )


def _marked(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every document of the blocks with its digest, marked as suspect or not."""
    for frame in frames:
        for ids, digests, answers, owners in zip(
            frame["ids"], frame["digests"], frame["answers"], frame["owners"], strict=True
        ):
            hashes, where, counts = np.unique(_hashes(digests), return_inverse=True, return_counts=True)
            owner, _ = _shares(hashes, int(owners))
            found = {a["owner"]: a["bitmap"] for a in answers}
            present, sizes = np.unique(owner, return_counts=True)
            elsewhere = [
                np.unpackbits(np.frombuffer(found[o], np.uint8), count=n).astype(bool)
                for o, n in zip(present.tolist(), sizes.tolist(), strict=True)
            ]
            suspect = (np.concatenate(elsewhere) | (counts > 1))[where]
            hexes = digests.hex()
            yield pd.DataFrame(
                {
                    "doc_id": pd.array([None if pd.isna(i) else int(i) for i in ids], "Int64"),
                    "digest": [hexes[i : i + 64] for i in range(0, len(hexes), 64)],
                    "suspect": suspect,
                }
            )


def mark_suspects(documents: DataFrame, owners: int | None = None, block_rows: int = 250_000) -> DataFrame:
    """Return ``doc_id``, ``digest`` (of the lower-cased text) and ``suspect`` for every row.

    A row that is not a suspect has a text of its own.  ``owners`` defaults to
    the session's number of shuffle partitions, or more where an owner would
    otherwise receive over a million hashes.  A block is one task's memory:
    about 100 bytes for each of ``block_rows`` documents.
    """
    if owners is None:
        shuffle = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        owners = max(shuffle, documents.count() // 1_000_000)
    blocks = saved(_sender_blocks(documents, owners, block_rows), "sender-blocks")
    answers = (
        blocks.select("block", F.inline("codes"))
        .groupBy("owner")
        .applyInPandas(_answer, "block string, owner int, bitmap binary")
        .groupBy("block")
        .agg(F.collect_list(F.struct("owner", "bitmap")).alias("answers"))
    )
    marked = (
        blocks.select("block", "ids", "digests")
        .join(answers, "block")
        .select("ids", "digests", "answers", F.lit(owners).alias("owners"))
        .mapInPandas(_marked, "doc_id long, digest string, suspect boolean")
    )
    return saved(marked, "marked-documents")


def _filter_digits(suspects: int) -> int:
    """How many hex digits of a digest tell its place in a filter for so many suspects."""
    wanted = (BITS_PER_SUSPECT * suspects).bit_length()
    return min(MOST_DIGITS, max(LEAST_DIGITS, -(-wanted // 4)))


def _filter_position(digest: str, digits: int) -> tuple[Column, Column]:
    """A digest's word and bit in the suspects' filter."""
    n = F.conv(F.substring(digest, 1, digits), 16, 10).cast("int")
    return F.shiftright(n, 6).alias("word"), n.bitwiseAND(63).alias("bit")


def split_suspects(documents: DataFrame, marked: DataFrame) -> DataFrame:
    """Add ``body`` (the text as compared), ``digest`` and ``suspect`` to the documents without shuffling them.

    Suspects are told by a bit filter, so a few others pass too; comparing the
    texts settles those.  The filter grows with the number of suspects.  Beyond
    30 million it stays at its largest and lets more and more others pass, which
    are shuffled as well.
    """
    digits = _filter_digits(marked.filter("suspect").count())
    bits = (
        marked.filter("suspect")
        .select(*_filter_position("digest", digits))
        .groupBy("word")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("bits"))
    )
    rows = documents.withColumn("body", ascii_lower(F.coalesce("text", F.lit(""))))
    rows = rows.withColumn("digest", F.sha2("body", 256))
    rows = rows.select("*", *_filter_position("digest", digits)).join(F.broadcast(bits), "word", "left")
    hit = F.coalesce(F.expr("getbit(bits, bit)") == 1, F.lit(False))
    return rows.withColumn("suspect", hit).drop("word", "bit", "bits")


def find_copies(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  Of equal texts the row with the largest id stays; rows without an
    id stay only where no row of the group has one.  Rows that repeat an id
    and its text are marked alike.  Other columns are ignored.
    """
    marked = mark_suspects(documents)
    groups = (
        split_suspects(documents.select("doc_id", "text"), marked)
        .filter("suspect")
        .groupBy("body", "digest")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
        .select("digest", "keep_id", "group_size", F.col("group_size").alias("n"))
    )
    found = lookup(marked, saved(groups, "text-groups"), ["digest"], "n", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_copies(documents: DataFrame) -> DataFrame:
    """Keep one row of each text, the one with the largest id, with all its columns.

    Rows whose text is their own never leave their partition.  Of rows that
    repeat both id and text one stays.
    """
    rows = documents.select(F.struct(*documents.columns).alias("row"), "doc_id", "text")
    split = split_suspects(rows, mark_suspects(documents))
    single = split.filter("NOT suspect").select("row.*")
    chosen = (
        split.filter("suspect")
        .groupBy("body")
        .agg(F.max_by("row", F.coalesce("doc_id", F.lit(-(2**63)))).alias("row"))
        .select("row.*")
    )
    return single.unionByName(chosen)


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays for its text and the size of its group."""
    return find_copies(read_table(spark, folder, "documents"))
