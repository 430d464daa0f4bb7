"""Encode and decode whole texts with a BPE tokenizer, reusing repeated passages.

Texts are cut into passages where a rolling hash of the last bytes says so, at
white space; the same passage is cut the same way in every document.  A worker
encodes each passage once and reuses its token ids, and a new passage reuses
the ids of words seen before.  At every joint of two passages the words on both
sides are encoded together; if that differs from their separate ids, the
passages are merged and encoded as one text, until all joints agree.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from ridelens.sources.parquet import read_table

#: The vocabulary used where no other is named, in the folder that TOKENIZER_DIR names.
TOKENIZER = "word_bpe_49k.json"
#: Bytes that the rolling hash covers, and words per passage on average (both powers of two).
WINDOW, WORDS = 16, 128
#: Words and passages that a worker remembers before it starts afresh: some 80 and 20 MB.
WORDS_KEPT, PASSAGES_KEPT = 400_000, 10_000
#: Rows that a worker handles at a time.
ROWS = 256

IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


def passages(text: bytes) -> list[bytes]:
    """Cut a text at the white space where the rolling hash of the bytes before is a multiple of `WORDS`."""
    data = np.frombuffer(text, np.uint8)
    rolling, factor, width = data.astype(np.uint32), 0x9E3779B1, 1
    while width < min(WINDOW, len(data)):
        rolling[width:] += rolling[:-width] * np.uint32(factor)
        factor, width = factor * factor % 2**32, 2 * width
    at_space = np.flatnonzero(IS_SPACE[data])
    cuts = at_space[rolling[at_space] >> np.uint32(16) & np.uint32(WORDS - 1) == 0].tolist()
    return [text[a:b] for a, b in zip([0, *cuts], [*cuts, len(text)], strict=True)]


class PassageEncoder:
    """Encodes texts to token ids (little-endian, 4 bytes each) and decodes them."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self._ids([b"a", b"b", b"a \n b"])[2] != b"".join(self._ids([b"a", b"b"])):
            raise ValueError("the tokenizer must drop white space and split words there")
        self.words: dict[bytes, bytes] = {}
        self.known: dict[bytes, bytes] = {}
        size = self.tokenizer.get_vocab_size()
        self.tokens = np.array([self.tokenizer.id_to_token(i) for i in range(size)], object)

    def _ids(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode("utf-8", "replace") for t in texts], add_special_tokens=False)
        return [array("I", e.ids).tobytes() for e in found]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Token ids of every text, equal to what the tokenizer gives for the whole text."""
        if len(self.words) > WORDS_KEPT:
            self.words = {}
        if len(self.known) > PASSAGES_KEPT:
            self.known = {}
        cut = [passages(t) for t in texts]
        new = {p: p.split() for p in set().union(*cut) - self.known.keys()}
        unseen = list(set().union(*new.values()) - self.words.keys())
        self.words.update(zip(unseen, self._ids(unseen), strict=True))
        for passage, found in new.items():
            self.known[passage] = b"".join([self.words[w] for w in found])
        return self._joined(cut)

    def _joined(self, cut: list[list[bytes]]) -> list[bytes]:
        """Put each text's passages together; merge and encode anew those whose joint differs as a whole."""
        joints = {}
        for parts in cut:
            for left, right in zip(parts, parts[1:], strict=False):
                joints[left, right] = (*left.rsplit(None, 1)[-1:], *right.split(None, 1)[:1])
        words = list(set(joints.values()))
        whole = self._ids([b" ".join(pair) for pair in words])
        # A word that ends or starts a passage was remembered with the passage, or is encoded here again.
        alone = {w: self.words.get(w) or self._ids([w])[0] for pair in words for w in pair}
        differ = {pair for pair, ids in zip(words, whole, strict=True) if ids != b"".join([alone[w] for w in pair])}
        out = []
        for parts in cut:
            ids, merged = [], b""
            for part, after in zip(parts, [*parts[1:], None], strict=True):
                merged += part
                if after is None or joints[part, after] not in differ:
                    ids.append(self.known[part] if merged == part else self._ids([merged])[0])
                    merged = b""
            out.append(b"".join(ids))
        return out

    def decode(self, codes: list[bytes]) -> list[str]:
        """The texts that the tokenizer gives for the ids, special tokens included."""
        ids = [np.frombuffer(code, "<u4") for code in codes]
        if self.tokenizer.decoder is None:  # then it puts a blank between tokens
            return [" ".join(self.tokens[i].tolist()) for i in ids]
        return self.tokenizer.decode_batch([i.tolist() for i in ids], skip_special_tokens=False)


@lru_cache(maxsize=1)
def _encoder(definition: str) -> PassageEncoder:
    """One encoder per worker process, kept from task to task with what it remembers."""
    return PassageEncoder(definition)


def encode_documents(documents: DataFrame, definition: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` (little-endian unsigned 32-bit numbers) and ``decoded`` for every row.

    ``definition`` is the tokenizer's JSON; its truncation and padding settings
    are not applied and no special tokens are added.  It must split words at
    white space, which is checked.  A null text is empty and has no ids.
    Repeated rows are encoded alike; other columns are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                rows = batch.slice(start, ROWS)
                ids = encoder.encode([t or b"" for t in rows.column(1).cast("binary").to_pylist()])
                columns = [rows.column(0), pa.array(ids, pa.binary()), pa.array(encoder.decode(ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"])

    rows = documents.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "doc_id long, ids binary, decoded string")


def token_digests(documents: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Number of tokens and digests of the ids and of the decoded text, for every document."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    with open(path, encoding="utf-8") as file:
        encoded = encode_documents(documents, file.read())
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again."""
    return token_digests(read_table(spark, folder, "documents"))
