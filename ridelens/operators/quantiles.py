"""Quantiles per group: exact lower quantiles and a relative-error sketch.

The sketch buckets positive values on a logarithmic grid with ratio
``gamma = (1 + a) / (1 - a)``; any value in a bucket is within a relative
error ``a`` of the bucket's representative.  Counting values per (group,
bucket) is a plain aggregate that Spark combines on the map side, and the
quantile search runs over the small bucket table, so a group of any size is
handled without collecting its values anywhere.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, functions as F

from ridelens.functions.keys import encode_key

_ZERO_BUCKET = -(2**31)


def relative_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    quantiles: dict[str, float],
    count_name: str = "n",
    rel_err: float = 0.01,
) -> DataFrame:
    """Estimate lower quantiles of non-negative ``value_col`` per group.

    ``quantiles`` maps output names to fractions q; the estimated value is within
    ``rel_err`` of the smallest v with at least a fraction q of values <= v.
    Returns ``group_cols``, ``count_name`` (exact count) and one column per quantile.
    """
    gamma = (1.0 + rel_err) / (1.0 - rel_err)
    log_gamma = math.log(gamma)
    v = F.col(value_col).cast("double")
    bucket = F.when(v <= 0, F.lit(_ZERO_BUCKET)).otherwise(F.ceil(F.log(v) / F.lit(log_gamma)).cast("int"))
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, bucket.alias("_b"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    # Group columns may be NULL; the window treats NULL as one group.
    w = Window.partitionBy(*group_cols).orderBy("_b")
    counts = counts.withColumns(
        {
            "_cum": F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
            "_n": F.sum("_c").over(Window.partitionBy(*group_cols)),
        }
    )
    aggs = [F.max("_n").alias(count_name)]
    for name, q in quantiles.items():
        rank = F.ceil(F.col("_n") * F.lit(q))
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col("_b"))).alias(f"_q_{name}"))
    out = counts.groupBy(*group_cols).agg(*aggs)
    rep = {
        name: F.when(F.col(f"_q_{name}") == _ZERO_BUCKET, F.lit(0.0)).otherwise(
            F.lit(2.0) * F.pow(F.lit(gamma), F.col(f"_q_{name}")) / F.lit(gamma + 1.0)
        )
        for name in quantiles
    }
    return out.select(*group_cols, F.col(count_name).cast("bigint"), *[rep[n].alias(n) for n in quantiles])


def exact_quantiles(
    df: DataFrame,
    group_cols: list[str],
    value_col: str,
    quantiles: dict[str, float],
    count_name: str = "n",
) -> DataFrame:
    """Exact lower quantiles of non-negative ``value_col`` per group.

    Values are counted in coarse bins of their logarithm, then in fine bins of
    the coarse bin that holds a quantile's rank, then one by one in that fine
    bin.  So no task orders more than a few thousand bins, or the distinct
    values within four millionths of each other, however large a group is.
    """
    v = F.col(value_col).cast("double")
    fine = F.when(v > 0, F.floor(F.log(v) * 250_000)).otherwise(F.lit(-(2**50)))
    # Group columns may be NULL, so an encoding of them is joined on.
    keys = [f"_k{i}" for i in range(len(group_cols))]
    encoded = {k: encode_key(F.col(c).cast("string")) for k, c in zip(keys, group_cols, strict=True)}
    values = df.filter(v.isNotNull()).withColumns({**encoded, "_fine": fine, "_value": v})
    values = values.withColumn("_coarse", F.floor(F.col("_fine") / 5000))
    bins = ["_coarse", "_fine", "_value"]
    values = values.groupBy(*group_cols, *keys, *bins).agg(F.count(F.lit(1)).alias("_c"))

    ranks = [F.struct(F.lit(name).alias("_q"), F.ceil(F.col("_n") * q).alias("_rank")) for name, q in quantiles.items()]
    found = values.groupBy(*group_cols, *keys).agg(F.sum("_c").alias("_n"))
    found = found.select("*", F.inline(F.array(*ranks)))
    for depth, level in enumerate(bins):
        outer = [*keys, *bins[:depth]]
        counts = values.groupBy(*outer, level).agg(F.sum("_c").alias("_c"))
        order = Window.partitionBy(*outer, "_q").orderBy(level).rowsBetween(Window.unboundedPreceding, 0)
        found = found.join(counts, outer).withColumn("_below", F.sum("_c").over(order) - F.col("_c"))
        found = found.filter((F.col("_below") < F.col("_rank")) & (F.col("_rank") <= F.col("_below") + F.col("_c")))
        found = found.withColumn("_rank", F.col("_rank") - F.col("_below")).drop("_below", "_c")
    return found.groupBy(*group_cols).agg(
        F.max("_n").alias(count_name), *[F.max(F.when(F.col("_q") == n, F.col("_value"))).alias(n) for n in quantiles]
    )
