"""Even shards of indivisible groups by best-fit-decreasing bin packing."""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.llm.common import checkpointed, documents
from leadspark.llm.spread import spread_positions

#: A group above ``1 / (shards * FINE)`` of all bytes is placed by itself; the
#: others are placed in ``shards * FINE`` bundles. Both are bounded in number.
FINE = 256


class CapacityTree:
    """Balanced search tree (a treap) of bins by remaining capacity."""

    def __init__(self, seed: int = 0):
        self._root, self._random = None, random.Random(seed)

    def insert(self, room: int, label: int) -> None:
        """Add a bin with ``room`` left."""
        low, high = self._split(self._root, (room, label))
        self._root = self._merge(self._merge(low, [(room, label), self._random.random(), None, None]), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the fullest bin that still has ``size`` left."""
        low, high = self._split(self._root, (size, -1))
        if high is None:
            return None
        node = high
        while node[2] is not None:
            node = node[2]
        found = node[0]
        _, high = self._split(high, (found[0], found[1] + 1))
        self._root = self._merge(low, high)
        return found

    def _split(self, node, key):
        """Nodes below ``key`` and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            low, high = self._split(node[3], key)
            return [node[0], node[1], node[2], low], high
        low, high = self._split(node[2], key)
        return low, [node[0], node[1], high, node[3]]

    def _merge(self, low, high):
        if low is None or high is None:
            return low if high is None else high
        if low[1] > high[1]:
            return [low[0], low[1], low[2], self._merge(low[3], high)]
        return [high[0], high[1], self._merge(low, high[2]), high[3]]


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[int]:
    """Bin of each item; a new bin opens only when no open one has room."""
    tree, bins, out = CapacityTree(), 0, [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        found = tree.take_tightest(sizes[item])
        if found is None:
            found, bins = (capacity, bins), bins + 1
        out[item] = found[1]
        tree.insert(found[0] - sizes[item], found[1])
    return out


def fit_into(sizes: list[int], shards: int) -> list[int]:
    """Best-fit-decreasing with the smallest capacity that needs ``shards``
    bins at most, found to one part in ten thousand."""
    low = max([math.ceil(sum(sizes) / shards), *sizes])
    high, best = 2 * low, None
    while best is None or high - low > low // 10_000:
        middle = (low + high) // 2 if best else high
        bins = best_fit_decreasing(sizes, middle)
        if max(bins, default=0) < shards:
            best, high = bins, middle
        elif best:
            low = middle + 1
        else:
            high *= 2
    return best


def shard_documents(docs: DataFrame, shards: int = 16, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spread all documents over ``shards`` of nearly equal bytes, equal texts
    together.

    Returns ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``,
    ``shard`` and ``slot`` (position in the shard, without gaps). A null text
    counts as empty. Only a set of copies larger than an even shard is
    cut, by its ids, since no shard could hold it whole. Repeated rows and
    null ids get a slot each; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = checkpointed(docs.select(
        F.col(id_col).alias("doc_id"), (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("h1"),
        F.xxhash64(text, F.lit(1)).alias("h2")))
    total, count = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    bundles = shards * FINE
    limit, even = total // bundles, max(1, total // shards)
    # At most one group in each ``limit`` bytes is above it.
    large = (rows.groupBy("h1", "h2").agg(F.sum("size").alias("bytes")).where(F.col("bytes") > limit)
             .select("h1", "h2", F.when(F.col("bytes") > even, F.ceil(F.col("bytes") * 8 / even)).otherwise(1)
                     .cast("long").alias("parts")))
    unit = F.when(F.col("parts").isNotNull(),
                  F.concat_ws(":", "h1", "h2", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("string"))
                  ).otherwise(F.pmod("h1", F.lit(bundles)).cast("string"))
    rows = rows.join(F.broadcast(large), ["h1", "h2"], "left").withColumn("unit", unit)
    units = rows.groupBy("unit").agg(F.sum("size").alias("bytes")).orderBy("unit").collect()
    placed = list(zip([u.unit for u in units], fit_into([u.bytes for u in units], shards) if units else []))
    shard = docs.sparkSession.createDataFrame(placed, "unit string, shard int")
    rows = rows.join(F.broadcast(shard), "unit").select("doc_id", "size", "text_crc32", "shard", F.lit(1).alias("one"))
    return spread_positions(rows, ["shard"], ["doc_id", "text_crc32", "size"], "one", "slot", count // shards).drop("one")


def document_shards(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sixteen training shards of nearly equal bytes."""
    return (shard_documents(documents(spark, table_dir))
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard")))
