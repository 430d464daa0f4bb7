"""Connected components of install ids linked by shared devices.

Install ids are nodes; two ids are linked when they were seen on the same
device.  Linking every pair of ids of a device would grow with the square of
the device's ids, so each device instead links its ids to the device's
smallest id (a star), which has the same components.

Components are found with the alternating *large-star / small-star* rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
each round is a grouping by node plus a join, the number of rounds grows with
the logarithm of the component size, and lineage is cut after each round by
checkpointing to the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _norm(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("src") != F.col("dst")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    # Every node links its larger neighbours to the smallest node of its neighbourhood.
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    m = both.groupBy("src").agg(F.least(F.min("dst"), F.first("src")).alias("m"))
    larger = both.filter(F.col("dst") > F.col("src"))
    out = larger.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    return _norm(out)


def _small_star(edges: DataFrame) -> DataFrame:
    # Every node links itself and its smaller neighbours to the smallest of them.
    oriented = edges.select(
        F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    )
    m = oriented.groupBy("src").agg(F.min("dst").alias("m"))
    out = oriented.join(m, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    out = out.unionByName(m.select(F.col("src"), F.col("m").alias("dst")))
    return _norm(out)


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` of the same type.
    Returns ``node`` and ``component``.
    """
    spark = nodes.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        raise RuntimeError("connected_components needs a checkpoint folder (spark.checkpoint.dir)")
    cur = _norm(edges.select("src", "dst")).checkpoint()
    while True:
        nxt = _small_star(_large_star(cur)).checkpoint()
        # Settled when the edge set no longer changes: one outer join finds any
        # edge present on one side only (both sides are duplicate-free).
        diff = cur.withColumn("_a", F.lit(1)).join(nxt.withColumn("_b", F.lit(1)), ["src", "dst"], "full_outer")
        changed = diff.filter(F.col("_a").isNull() | F.col("_b").isNull()).limit(1).count()
        cur = nxt
        if changed == 0:
            break
    # After settling every edge points from a node to its component's smallest node.
    labels = cur.groupBy("src").agg(F.min("dst").alias("component"))
    out = nodes.select("node").distinct().join(labels, nodes["node"] == labels["src"], "left")
    return out.select("node", F.coalesce(F.least("component", "node"), F.col("node")).alias("component"))


def identity_clusters(events: DataFrame) -> DataFrame:
    """Cluster install ids (lower-cased, non-NULL) that share devices, transitively."""
    ids = events.select(
        F.lower("anonymous_id").alias("node"), F.lower("context_device_id").alias("device")
    ).filter(F.col("node").isNotNull())
    nodes = ids.select("node").distinct()
    pairs = ids.filter(F.col("device").isNotNull()).distinct()
    hub = pairs.groupBy("device").agg(F.min("node").alias("hub"))
    edges = pairs.join(hub, "device").select(F.col("node").alias("src"), F.col("hub").alias("dst"))
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("anonymous_key"), F.col("component").alias("cluster_key"), "cluster_size"
    )
