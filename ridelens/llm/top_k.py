"""Exact top-k search by inner product, for many queries at once.

Vectors are packed into blocks, and every block of queries meets every block of
candidates, both read from storage and neither shuffled nor broadcast.  Rather than sorting scores, each round counts them in a histogram
per query and narrows the range that holds the k-th best, until that score is
known exactly.  A last round keeps what reaches it and settles ties by id.
Scores are computed anew in each round and never stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ridelens.llm.common import saved
from ridelens.sources.parquet import read_table

#: A histogram has 2**BIN_BITS bins.
BIN_BITS = 10
#: A task holds this many blocks of queries at a time.
BLOCKS_AT_ONCE = 16
#: Marks a query's own row among the candidates.
OWN = np.int64(-(2**62))

#: What `nearest_vectors` returns, in DuckDB SQL over the view `embeddings`.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % 50 = 0),
ranked AS (
  SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
  FROM scores)
SELECT * FROM ranked WHERE rank <= 5
"""


def _blocks(vectors: DataFrame, scale: int, rows: int) -> DataFrame:
    """Packed blocks of up to ``rows`` vectors of one length, scaled and rounded down."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, part in frame.groupby(frame["v"].map(len)):
                values = np.floor(scale * np.stack(part["v"].to_numpy()).astype(np.float64).reshape(len(part), size))
                good = np.isfinite(values).all(1)
                ids, values = part["id"].to_numpy(np.int64)[good], values[good]
                for i in range(0, len(ids), rows):
                    block = values[i : i + rows]
                    longest = float(np.sqrt((block**2).sum(1)).max())
                    yield pd.DataFrame(
                        {"size": size, "ids": [ids[i : i + rows].tobytes()], "v": [block.tobytes()], "longest": longest}
                    )

    complete = vectors.filter("id IS NOT NULL AND v IS NOT NULL AND NOT exists(v, x -> x IS NULL)")
    return complete.mapInPandas(run, "size int, ids binary, v binary, longest double")


def _scores(pair) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, candidate ids and their scores; `OWN` where both are the same."""
    queries, candidates = np.frombuffer(pair.query_ids, np.int64), np.frombuffer(pair.ids, np.int64)
    q = np.frombuffer(pair.query_v).reshape(len(queries), pair.size)
    c = np.frombuffer(pair.v).reshape(len(candidates), pair.size)
    if pair.reach >= 2.0**53:  # beyond what floating point adds exactly
        q, c = q.astype(np.int64), c.astype(np.int64)
    scores = (q @ c.T).astype(np.int64)
    scores[queries[:, None] == candidates] = OWN
    return queries, candidates, scores


def _histograms(k: int, bits: int):
    """Count scores in bins of 2**bits, from the bin of a block's own k-th best upwards: lower ones can't matter."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples():
                _, candidates, scores = _scores(pair)
                low = np.asarray(pair.low)[:, None]
                # Scores above the range under study count in one bin on top of it.
                bins = np.where(scores == OWN, -1, np.clip((scores - low) >> bits, -1, 2**BIN_BITS))
                place = max(0, len(candidates) - k)
                least = np.maximum(np.partition(bins, place, axis=1)[:, place], 0)
                row, col = np.nonzero(bins >= least[:, None])
                cells, n = np.unique(row * (2**BIN_BITS + 1) + bins[row, col], return_counts=True)
                row, found = np.divmod(cells, 2**BIN_BITS + 1)
                yield pd.DataFrame({"block": pair.block, "row": row, "bin": found, "n": n})

    return run


def _best(k: int):
    """The pairs that reach the k-th best score; of those just equal to it a block's first k by id."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples():
                queries, candidates, scores = _scores(pair)
                order = np.argsort(candidates, kind="stable")
                candidates, scores = candidates[order], scores[:, order]
                low = np.asarray(pair.low)[:, None]
                equal = (scores == low) & (low > OWN)
                row, col = np.nonzero((scores > low) | equal & (np.cumsum(equal, axis=1) <= k))
                yield pd.DataFrame(
                    {
                        "block": pair.block,
                        "row": row,
                        "query_id": queries[row],
                        "vec_id": candidates[col],
                        "score": scores[row, col],
                    }
                )

    return run


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, scale: int = 256, query_rows: int = 512, rows: int = 4096
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best candidates.

    Both inputs have ``id`` and ``v``, an array of numbers; components are
    multiplied by ``scale`` and rounded down, and scores must fit in a long.
    Rows without an id, without a vector, or with a null or non-finite
    component take no part.  A query never meets a candidate of its own id or
    of another length, and gets fewer rows where there are fewer candidates.
    Ties go to the smaller id.  Repeated rows are ranked like any other, and
    empty vectors score 0 with each other.  Without queries or candidates the
    result is empty; other columns are left out.
    """
    spark = queries.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    asked = _blocks(queries, scale, query_rows).select(
        "size", F.col("ids").alias("query_ids"), F.col("v").alias("query_v"), F.col("longest").alias("query_longest")
    )
    asked = saved(asked.withColumn("block", F.expr("uuid()")), "query-blocks")
    stored = saved(_blocks(candidates, scale, rows).repartition(tasks), "candidate-blocks")
    longest, blocks = asked.agg(F.max("query_longest"), F.count("*")).first()
    reach = (stored.agg(F.max("longest")).first()[0] or 0.0) * (longest or 0.0)
    bits = max(BIN_BITS, int(2 * reach + 2).bit_length())
    bottom = max(int(-reach) - 1, int(OWN) + 1)
    n = (F.octet_length("query_ids") / 8).cast("int")
    asked = asked.withColumn("low", F.array_repeat(F.lit(bottom).cast("long"), n))

    def pairs(state: DataFrame) -> DataFrame:
        # Each task reads its candidates and a share of the queries, which are the smaller side.
        shares = state.coalesce(-(-blocks // BLOCKS_AT_ONCE) or 1).hint("shuffle_replicate_nl")
        return stored.join(shares, "size").withColumn("reach", F.lit(reach))

    query = Window.partitionBy("block", "row")
    while bits > 0:
        bits = max(0, bits - BIN_BITS)
        counts = (
            pairs(asked)
            .mapInPandas(_histograms(k, bits), "block string, row long, bin long, n long")
            .groupBy("block", "row", "bin")
            .agg(F.sum("n").alias("n"))
        )
        # The k-th best lies in the highest bin with k scores in it or above; with fewer scores, in the lowest.
        above = F.sum("n").over(query.orderBy(F.desc("bin")))
        kth = (
            counts.select("block", "row", "bin", above.alias("above"))
            .groupBy("block", "row")
            .agg(F.coalesce(F.max(F.when(F.col("above") >= k, F.col("bin"))), F.min("bin")).alias("bin"))
            .groupBy("block")
            .agg(F.map_from_entries(F.collect_list(F.struct("row", "bin"))).alias("kth"))
        )
        step = F.lit(2**bits).cast("long")
        low = F.transform("low", lambda x, i: x + F.coalesce(F.col("kth")[i.cast("long")], F.lit(0)) * step)
        asked = asked.join(kth, "block", "left").withColumn("low", low).drop("kth")
        asked = saved(asked, "query-ranges")
    best = pairs(asked).mapInPandas(_best(k), "block string, row long, query_id long, vec_id long, score long")
    rank = F.row_number().over(query.orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = read_table(spark, folder, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("v"))
    return top_k(vectors.filter("id % 50 = 0"), vectors, k=5)
