"""Move a sharded table to new shard sizes while moving as few bytes as possible.

Each old shard is cut into blocks by a hash of the document id.  A minimum-cost
flow from the old shards' sizes to the new capacities tells how many bytes to
move between which shards; whole blocks are picked to make up those amounts,
and only the shards that gain or lose blocks are written again.
"""

from __future__ import annotations

import heapq
from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ridelens.llm.common import saved
from ridelens.runtime import new_run_dir
from ridelens.sources.parquet import read_table

#: Blocks per old shard.  Shards x blocks bounds what the planner sees and what is broadcast, at any input size.
BLOCKS = 4096
#: About so many bytes of text go to one file, and so to one task.
FILE_BYTES = 256_000_000


def cheapest_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> dict[tuple[int, int], int]:
    """Ship all of ``supply`` into ``capacity`` at the least total cost: {(from, to): amount}.

    Sends along the cheapest augmenting path until nothing is left; a path may
    take back what an earlier one has sent.
    """
    flow: dict[tuple[int, int], int] = defaultdict(int)
    supply, capacity = list(supply), list(capacity)
    while any(supply):
        # Bellman-Ford over old shards ("old", i) and new shards ("new", j).
        best = {("old", i): (0, None) for i, s in enumerate(supply) if s}
        changed = True
        while changed:
            changed = False
            for i, row in enumerate(cost):
                for j, price in enumerate(row):
                    steps = [(("old", i), ("new", j), price)]
                    if flow[i, j]:
                        steps.append((("new", j), ("old", i), -price))
                    for a, b, p in steps:
                        if a in best and (b not in best or best[a][0] + p < best[b][0]):
                            best[b], changed = (best[a][0] + p, a), True
        end = min((("new", j) for j, c in enumerate(capacity) if c), key=lambda node: best[node][0])
        path = [end]
        while best[path[-1]][1]:
            path.append(best[path[-1]][1])
        path.reverse()
        steps = list(zip(path, path[1:], strict=False))
        amount = min(
            [supply[path[0][1]], capacity[end[1]], *(flow[b[1], a[1]] for a, b in steps if a[0] == "new")]
        )
        for a, b in steps:
            if a[0] == "old":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        supply[path[0][1]] -= amount
        capacity[end[1]] -= amount
    return {edge: amount for edge, amount in flow.items() if amount}


def assign_blocks(sizes: dict[tuple[int, int], int], shares: list[float]) -> dict[tuple[int, int], int]:
    """New shard of every (old shard, block), given the blocks' bytes and the new shards' shares."""
    total, n = sum(sizes.values()), len(shares)
    edges = [round(total * sum(shares[:j]) / sum(shares)) for j in range(n)] + [total]
    capacity = [b - a for a, b in zip(edges, edges[1:], strict=False)]
    supply = [0] * (1 + max((old for old, _ in sizes), default=0))
    for (old, _), size in sizes.items():
        supply[old] += size
    flow = cheapest_flow(supply, capacity, [[int(i != j) for j in range(n)] for i in range(len(supply))])
    wanted = defaultdict(list)
    for (old, new), amount in flow.items():
        heapq.heappush(wanted[old], (-amount, new))
    target = {}
    # Largest blocks first, each to where most bytes are still due.
    for (old, block), size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        due, new = wanted[old][0]
        heapq.heapreplace(wanted[old], (due + size, new))
        target[old, block] = new
    return target


def reshard(documents: DataFrame, old_shard: Column, shares: list[float], blocks: int = BLOCKS) -> DataFrame:
    """Return ``doc_id``, ``text``, ``old_shard``, ``block`` and ``shard``, stored by shard.

    ``old_shard`` numbers the present shards from 0; ``shares`` are the new
    shards' sizes in proportion.  A row's size is its text's UTF-8 bytes plus
    one.  Shards come as close to their shares as whole blocks allow.  A null
    text stays null, rows without an id share one block, and repeated rows
    stay together.  An empty table stays empty.
    """
    spark = documents.sparkSession
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    rows = documents.select("doc_id", "text", old_shard.cast("int").alias("old_shard"), block.alias("block"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    found = rows.groupBy("old_shard", "block").agg(F.sum(size).alias("size")).collect()
    target = assign_blocks({(r.old_shard, r.block): r.size for r in found}, shares)
    sizes: dict[int, int] = defaultdict(int)
    for r in found:
        sizes[target[r.old_shard, r.block]] += r.size
    files = {shard: -(-size // FILE_BYTES) for shard, size in sizes.items()}
    plan = spark.createDataFrame(
        [(*place, shard, files[shard]) for place, shard in target.items()],
        "old_shard int, block int, shard int, files long",
    )
    changed = sorted({x for (old, _), new in target.items() if old != new for x in (old, new)})
    placed = rows.join(F.broadcast(plan), ["old_shard", "block"])
    # Each changed shard is written anew, in files that its rows are dealt to.
    path = new_run_dir(spark, "shards")
    moved, file = placed.filter(F.col("shard").isin(changed)), F.pmod(F.xxhash64("doc_id", "text"), "files")
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), sum(files[shard] for shard in changed))
    moved.repartition(tasks, "shard", file).drop("files").write.parquet(path)
    rest = placed.filter(~F.col("shard").isin(changed)).drop("files")
    return rest.unionByName(spark.read.schema(rest.schema).parquet(path))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Bring documents that lie sharded by source into eight shards of equal bytes, and number each shard's rows."""
    documents = read_table(spark, folder, "documents")
    by_source = F.pmod(F.crc32(F.coalesce("source", F.lit("")).cast("binary")), F.lit(8))
    text = F.coalesce("text", F.lit(""))
    rows = reshard(documents, by_source, shares=[1.0] * 8).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        "shard",
        "old_shard",
        "block",
    )
    rows = saved(rows, "shard-rows")
    # Rows are numbered within their block, and blocks start where the one before ends.
    part = ["shard", "old_shard", "block"]
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("old_shard", "block")) - F.col("n")
    starts = rows.groupBy(*part).agg(F.count("*").alias("n")).select(*part, before.alias("start"))
    place = F.row_number().over(Window.partitionBy(*part).orderBy("doc_id", "text_crc32")) - 1
    return (
        rows.withColumn("place", place)
        .join(F.broadcast(starts), part)
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("start") + F.col("place")).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )
