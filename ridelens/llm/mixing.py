"""Sample documents so that sources, languages and topics get their target shares of tokens.

Tokens are summed per cell (source, language, topic).  Iterative proportional
fitting rakes the cells: it scales them to meet one set of targets after the
other until all hold at once.  A cell's raked share over its present one is the
chance of each of its documents to stay.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ridelens.llm.common import lookup, saved
from ridelens.runtime import new_run_dir
from ridelens.sources.parquet import read_table

MARGINS = ("source", "lang", "topic")
#: Stands for all values of a column that are given no target of their own.
REST = "(rest)"
#: Up to so many cells are raked in the driver's memory, and more as a stored table.
CELLS_IN_MEMORY = 100_000
#: Raking ends when no chance changes by more than this in a round, or after so many rounds.
TOLERANCE, ROUNDS = 1e-6, 500
#: Where targets can't all be met, no cell gets less than this part of the chance that it would have without targets.
LEAST_CHANCE = 0.1
#: Up to so many languages' mean profiles are broadcast.
MEANS_TO_BROADCAST = 10_000
#: Length of a document's word profile.
PROFILE = 64


def cell_name(column: str) -> Column:
    """A column's value as text to join on, which tells null from every other value."""
    return F.when(F.col(column).isNull(), "").otherwise(F.concat(F.lit("="), column))


def with_topics(documents: DataFrame, topics: int) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokens`` (words) and ``topic`` (a number as text) for every row.

    Topics are clusters of word profiles: hashed word frequencies less their
    mean in the document's language, so that languages don't pass for topics.
    """
    words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[ \t-\r]+"), lambda w: w != "")
    hashed = HashingTF(numFeatures=PROFILE, inputCol="words", outputCol="counts").transform(
        documents.select("doc_id", "source", "lang", words.alias("words"))
    )
    share = F.transform(vector_to_array("counts"), lambda n: n / F.greatest(F.size("words"), F.lit(1)))
    rows = saved(
        hashed.select("doc_id", "source", "lang", F.size("words").cast("long").alias("tokens"), share.alias("profile")),
        "word-profiles",
    )
    if rows.isEmpty():
        return rows.drop("profile").withColumn("topic", F.lit("0"))
    rows = rows.withColumn("group", cell_name("lang"))
    mean = F.array(*[F.avg(F.col("profile")[i]) for i in range(PROFILE)]).alias("mean")
    means = saved(rows.groupBy("group").agg(mean, F.count("*").alias("n")), "language-means")
    if means.count() <= MEANS_TO_BROADCAST:
        centred = rows.join(F.broadcast(means), "group")
    else:
        centred = lookup(rows, means, ["group"], "n")
    centred = centred.select(
        "doc_id",
        "source",
        "lang",
        "tokens",
        array_to_vector(F.zip_with("profile", "mean", lambda x, mean: x - mean)).alias("centred"),
    )
    # Short texts stray far from the mean; their direction is what counts.
    centred = Normalizer(inputCol="centred", outputCol="features").transform(centred)
    model = KMeans(k=topics, seed=7, maxIter=10, predictionCol="cluster").fit(centred)
    return saved(
        model.transform(centred).select("doc_id", "source", "lang", "tokens", F.col("cluster").cast("string").alias("topic")),
        "document-topics",
    )


def count_cells(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The ``tokens`` and the number of rows, ``n``, of each cell."""
    return saved(rows.groupBy(*keys).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")), "cells")


def flattened_shares(cells: DataFrame, key: str, power: float) -> DataFrame:
    """A target for every value of a column: its share of tokens to a power.

    A power below 1 gives small ones more weight.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    return cells.groupBy(key).agg(F.pow(F.sum("tokens") / total, F.lit(power)).alias("weight"))


def _warn_unsettled() -> None:
    warnings.warn(f"chances still change after {ROUNDS} rounds of raking; see reached_shares", stacklevel=3)


def rake(tokens: np.ndarray, codes: np.ndarray, targets: list[np.ndarray], keep: float) -> np.ndarray:
    """Chance to stay for each cell, so that about ``keep`` of all tokens stay and every margin meets its targets.

    ``codes`` has each cell's value per margin.  Where a target asks for more
    tokens than there are, all of them stay.  Targets that contradict each other
    starve no cell: only a target of zero takes its chance below `LEAST_CHANCE`.
    """
    chance, total = np.full(len(tokens), keep), keep * tokens.sum()
    for _ in range(ROUNDS):
        before = chance
        for margin, target in zip(codes.T, targets, strict=True):
            present = np.bincount(margin, tokens, len(target)) > 0
            wanted = total * target * present / max((target * present).sum(), 1e-300)
            now = np.bincount(margin, chance * tokens, len(target))
            scaled = chance * (wanted / np.maximum(now, 1e-300))[margin]
            chance = np.where(scaled > 0, np.clip(scaled, LEAST_CHANCE * keep, 1), 0)
        if np.abs(chance - before).max(initial=0) < TOLERANCE:
            return chance
    _warn_unsettled()
    return chance


def rake_stored(cells: DataFrame, weights: dict[str, DataFrame], keep: float) -> DataFrame:
    """Add ``probability`` to a stored table of cells by the rule of `rake`, with no list of cells or values in memory."""
    spark = cells.sparkSession
    total = keep * (cells.agg(F.sum("tokens")).first()[0] or 0)
    wanted = {}
    for key, table in weights.items():
        present = cells.groupBy(key).agg(F.sum("tokens").alias("present"), F.count("*").alias("cells"))
        weight = F.when(F.col("present") > 0, F.col("weight")).otherwise(0.0)
        found = saved(present.join(table, key, "left").select(key, "cells", F.coalesce(weight, F.lit(0.0)).alias("weight")), "targets")
        whole = max(found.agg(F.sum("weight")).first()[0] or 0, 1e-300)
        wanted[key] = found.select(key, "cells", (F.col("weight") / whole * total).alias("wanted"))
    raked, path = cells.withColumn("probability", F.lit(float(keep))), None
    for _ in range(ROUNDS):
        raked = raked.withColumn("before", F.col("probability"))
        for key, table in wanted.items():
            now = raked.groupBy(key).agg(F.sum(F.col("probability") * F.col("tokens")).alias("now"))
            factor = F.col("wanted") / F.greatest("now", F.lit(1e-300))
            factors = saved(table.join(now, key).select(key, "cells", factor.alias("factor")), "factors")
            chance = F.col("probability") * F.col("factor")
            chance = F.when(chance > 0, F.greatest(F.least(chance, F.lit(1.0)), F.lit(LEAST_CHANCE * keep))).otherwise(0.0)
            scaled = lookup(raked, factors, [key], "cells").withColumn("probability", chance).drop("factor")
            last, path = path, new_run_dir(spark, "raked-cells")
            scaled.write.parquet(path)
            raked = spark.read.schema(scaled.schema).parquet(path)
            if last:  # written by the step before and no longer read
                folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(last)
                folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        change = raked.agg(F.max(F.abs(F.col("probability") - F.col("before")))).first()[0] or 0
        raked = raked.drop("before")
        if change < TOLERANCE:
            return raked
    _warn_unsettled()
    return raked


def draw(rows: DataFrame, cells: DataFrame, weights: dict[str, DataFrame], keep: float, seed: int) -> DataFrame:
    """Add ``probability`` and ``kept`` to rows with the columns of their cell, which are dropped.

    ``weights`` has a table of targets for each of these columns; values that
    are not in it stay out.
    """
    keys = list(weights)
    if cells.count() <= CELLS_IN_MEMORY:
        found = cells.select(*keys, "tokens").collect()
        codes, targets = np.zeros((len(found), len(keys)), np.int64), []
        for i, key in enumerate(keys):
            target = {r[key]: r["weight"] for r in weights[key].collect()}
            numbers: dict[str, int] = {}
            codes[:, i] = [numbers.setdefault(r[key], len(numbers)) for r in found]
            targets.append(np.array([target.get(value, 0.0) for value in numbers]))
        chances = rake(np.array([r["tokens"] for r in found], np.float64), codes, targets, keep)
        table = rows.sparkSession.createDataFrame(
            [(*[r[k] for k in keys], float(p)) for r, p in zip(found, chances, strict=True)],
            ", ".join(f"{k} string" for k in keys) + ", probability double",
        )
        rows = rows.join(F.broadcast(table), keys)
    else:
        rows = lookup(rows, rake_stored(cells, weights, keep).select(*keys, "probability", "n"), keys, "n")
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**53)) / F.lit(2.0**53)
    return rows.drop(*keys).withColumn("kept", chance < F.col("probability"))


def mix(rows: DataFrame, targets: dict[str, dict[str, float]], keep: float, seed: int = 11) -> DataFrame:
    """Add ``probability`` and ``kept`` to rows with ``doc_id``, ``tokens`` and the columns named in ``targets``.

    Each column's targets give values their weights; `REST` stands for all
    other values and null, which stay out if it has no target.  Whether a row
    stays depends on its id and ``seed`` alone: rows with equal ids in a cell
    stay or go together.
    """
    spark, weights = rows.sparkSession, {}
    for column, target in targets.items():
        key, own = f"{column}_cell", [value for value in target if value != REST]
        rows = rows.withColumn(key, F.when(F.col(column).isin(own), cell_name(column)).otherwise(""))
        named = [("" if value == REST else f"={value}", float(weight)) for value, weight in target.items()]
        weights[key] = spark.createDataFrame(named, f"{key} string, weight double")
    return draw(rows, count_cells(rows, list(weights)), weights, keep, seed)


def mix_documents(documents: DataFrame, keep: float = 0.5, topics: int = 8, power: float = 0.5, seed: int = 11) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``topic``, ``tokens``, ``probability`` and ``kept`` for every row.

    Large sources, languages and topics are held back: each gets its share of
    tokens to the given power.  Texts without words have no tokens and follow
    their cell; null counts as a value of its own.
    """
    keys = {f"{c}_cell": cell_name(c) for c in MARGINS}
    rows = with_topics(documents, topics).withColumns(keys)
    cells = count_cells(rows, list(keys))
    return draw(rows, cells, {key: flattened_shares(cells, key, power) for key in keys}, keep, seed)


def reached_shares(mixed: DataFrame, column: str, power: float = 0.5) -> DataFrame:
    """Per value of a column: its share of all tokens, the one wanted (by the same ``power``) and the one to be expected.

    ``mixed`` is what `mix_documents` returns; the last two differ where targets contradict each other.
    """
    found = saved(
        mixed.groupBy(column).agg(
            F.sum("tokens").alias("given"), F.sum(F.col("tokens") * F.col("probability")).alias("reached")
        ),
        "reached-tokens",
    )
    total = found.agg(F.sum("given").alias("given"), F.sum("reached").alias("reached")).first()
    found = found.withColumn("wanted", F.pow(F.col("given") / F.lit(total["given"] or 1), F.lit(power)))
    wanted = found.agg(F.sum("wanted")).first()[0] or 1
    return found.select(
        column,
        (F.col("given") / F.lit(total["given"] or 1)).alias("given"),
        (F.col("wanted") / F.lit(wanted)).alias("wanted"),
        (F.col("reached") / F.lit(total["reached"] or 1)).alias("reached"),
    )


def sample_mixture(documents: DataFrame, keep: float = 0.5) -> DataFrame:
    """Keep the sampled documents, with all their columns.  Rows without an id stay."""
    gone = mix_documents(documents, keep).filter("NOT kept").select("doc_id").distinct()
    return documents.join(gone, "doc_id", "left_anti").select(*documents.columns)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's chance to enter the training mixture, and whether it does."""
    return mix_documents(read_table(spark, folder, "documents"))
