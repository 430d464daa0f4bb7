"""Tell a text's language by how well each language's model would compress it.

Every language has a tree of the contexts (up to three symbols) seen in its
texts, with counts of what followed.  Prediction by partial matching turns the
counts into code lengths: a symbol new to a context costs an escape to the next
shorter one.  The counts are frozen after learning, so the cost of a symbol
depends on its context alone and whole texts are scored by table lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ridelens.sources.parquet import read_table

#: Symbol of each byte: 0 for ASCII other than letters, 1-26 for letters of either case, then the bytes above ASCII.
SYMBOLS = 27 + 128
SYMBOL = np.zeros(256, np.int32)
SYMBOL[ord("a") : ord("z") + 1] = SYMBOL[ord("A") : ord("Z") + 1] = np.arange(1, 27)
SYMBOL[128:] = np.arange(27, SYMBOLS)
#: A context of two or three symbols has its own node once seen this often.
NODE_COUNT = 20
#: Costs looked up at a time (symbols times languages), to bound the memory that a very long text takes.
AT_ONCE = 1 << 22
UNKNOWN = "und"


def _symbols(text: bytes) -> np.ndarray:
    """A text's symbols after a start of three blanks."""
    return np.concatenate([np.zeros(3, np.int32), SYMBOL[np.frombuffer(text, np.uint8)]])


def _contexts(s: np.ndarray) -> np.ndarray:
    """The number of the three symbols before each position."""
    return (s[:-3] * SYMBOLS + s[1:-2]) * SYMBOLS + s[2:-1]


@dataclass
class LanguageModel:
    """Code lengths of symbols, in nats; those of all languages side by side.

    ``node`` is the deepest node of every context.  A symbol costs what its row
    of ``cost`` says plus the node's ``escape``.  Only symbols seen at a node have
    a row of their own; ``row`` sends others to that of the next shorter context.
    """

    languages: list[str]
    node: np.ndarray
    row: np.ndarray
    cost: np.ndarray
    escape: np.ndarray

    def lengths(self, text: bytes) -> np.ndarray:
        """The text's code length in each language, in nats."""
        symbols, total = _symbols(text), np.zeros(len(self.languages))
        step = max(AT_ONCE // len(self.languages), 1)
        for i in range(0, len(text), step):
            part = symbols[i : i + step + 3]
            nodes = self.node[_contexts(part)]
            rows = self.row.ravel().take(nodes * SYMBOLS + part[3:])
            total += (self.cost.take(rows, 0) + self.escape.take(nodes, 0)).sum(0, dtype=np.float64)
        return total

    def predict(self, text: str | None) -> tuple[str, float]:
        """The most likely language and its probability, all being equally likely beforehand."""
        if not self.languages or not any(map(str.isalpha, text or "")):
            return UNKNOWN, 0.0
        lengths = self.lengths(text.encode("utf-8", "replace"))
        best = int(lengths.argmin())
        return self.languages[best], float(1 / np.exp(np.minimum(lengths[best] - lengths, 0)).sum())


def build_model(counts: pd.DataFrame) -> LanguageModel:
    """Build the trees from counts ``n`` of four-symbol runs ``gram`` per ``lang``."""
    languages = sorted(counts["lang"].unique())
    lang = counts["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(np.int64)
    gram, n = counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(np.float64)
    context, symbol = np.divmod(gram, SYMBOLS)
    node = np.zeros(SYMBOLS**3, np.int32)
    # The shortest context escapes to node 0, where all symbols are equally likely.
    row = np.zeros((1, SYMBOLS), np.int32)
    cost, escape = np.full((1, len(languages)), np.log(SYMBOLS)), np.zeros((1, len(languages)))
    for depth in range(4):
        seen, where = np.unique(context % SYMBOLS**depth, return_inverse=True)
        often = np.bincount(where, n, len(seen)) >= (NODE_COUNT if depth > 1 else 0)
        kept, number = often[where], np.cumsum(often) - 1
        runs, at = np.unique(number[where[kept]] * SYMBOLS + symbol[kept], return_inverse=True)
        new, following = np.divmod(runs, SYMBOLS)
        times = np.zeros((len(runs), len(languages)))
        np.add.at(times, (at, lang[kept]), n[kept])
        total, kinds = np.zeros((2, often.sum(), len(languages)))
        np.add.at(total, new, times)
        np.add.at(kinds, new, times > 0)
        shorter = node[seen[often]]
        # A context that a language has never seen costs nothing to escape.
        escapes = escape[shorter] - np.log(np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1))
        known = -np.log(np.maximum(times, 1) / np.maximum(total + kinds, 1)[new]) - escapes[new]
        rows = row[shorter]
        costs = np.where(times > 0, known, cost[rows[new, following]])
        rows[new, following] = len(cost) + np.arange(len(runs))
        node.reshape(-1, SYMBOLS**depth)[:, seen[often]] = len(row) + np.arange(often.sum())
        row, cost, escape = np.concatenate([row, rows]), np.concatenate([cost, costs]), np.concatenate([escape, escapes])
    return LanguageModel(languages, node, row, cost.astype(np.float32), escape.astype(np.float32))


def learn(labelled: DataFrame, documents_per_language: int = 2000) -> LanguageModel:
    """Learn from rows with ``doc_id``, ``text`` and a non-null ``lang``.

    About ``documents_per_language`` whole texts of each language are used,
    picked by a hash of the id; all of them where there are fewer.  What comes
    to the driver is a count for each distinct run of four symbols in these.
    """
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    found = rows.groupBy("lang").count().collect()
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = F.lit(False)
    for row in found:
        chosen |= (F.col("lang") == row["lang"]) & (picked < int(1e6 * documents_per_language / row["count"]) + 1)

    def grams(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                each = [_symbols(t.encode("utf-8", "replace")) for t in texts]
                runs = np.concatenate([_contexts(s) * np.int64(SYMBOLS) + s[3:] for s in each])
                gram, n = np.unique(runs, return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": gram, "n": n})

    counted = rows.filter(chosen).select("lang", "text").mapInPandas(grams, "lang string, gram long, n long")
    return build_model(counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())


def predicted(model: LanguageModel, text: Column, spark: SparkSession) -> Column:
    """``lang_pred`` and ``score`` of a text column, as a struct."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model = shared.value
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score"])

    return predict.asNondeterministic()(text)  # evaluated once, whatever is selected from it


def held_out() -> Column:
    """Whether a document is kept from learning; rows without an id are not."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(documents: DataFrame) -> DataFrame:
    """Add ``held_out``, ``lang_pred`` and ``score`` (0 to 1) to every row.

    Learns from the labelled rows that are not held out, and predicts from the
    whole text alone.  A text that is null, has no letter, or comes where there
    is nothing to learn from is ``und`` with score 0.  Ties go to the first
    language by name.
    """
    marked = documents.withColumn("held_out", held_out())
    model = learn(marked.filter("NOT held_out").select("doc_id", "text", "lang"))
    found = marked.withColumn("prediction", predicted(model, F.col("text"), documents.sparkSession))
    return found.select(*marked.columns, "prediction.lang_pred", "prediction.score")


def keep_identified(documents: DataFrame) -> DataFrame:
    """Drop documents in no recognizable language; fill in the language of those that lack it."""
    rows = documents.select("doc_id", "text", "lang", F.struct(*documents.columns).alias("row"))
    found = identify_languages(rows).filter(F.col("lang_pred") != UNKNOWN)
    lang = F.coalesce("lang", "lang_pred").alias("lang")
    return found.select(*[lang if c == "lang" else F.col("row")[c].alias(c) for c in documents.columns])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, with whether it was kept from learning."""
    found = identify_languages(read_table(spark, folder, "documents").select("doc_id", "text", "lang"))
    return found.select("doc_id", "held_out", "lang_pred", "score")
