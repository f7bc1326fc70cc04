"""Mixing of sources to target weights by permuted fixed-length blocks."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadspark.llm.common import checkpointed, documents
from leadspark.llm.spread import spread_positions

BLOCK_WORDS = 256
OUTPUT_SHARDS = 64
#: Slots that one row of the plan stands for before they are written out.
CHUNK_SLOTS = 10_000
WORD = r"[^\x20\x09-\x0D]+"


@dataclass
class Share:
    """One source of the mix. ``slots`` blocks are drawn from its ``blocks``."""

    source: str | None
    size: int
    target: float
    blocks: int
    slots: int


def target_words(sizes: list[int], weights: list[float], total: float, most_repeats: float) -> list[float]:
    """Share ``total`` words by weight; a source stops at ``most_repeats``
    times its size and what it can't give goes to the others by weight."""
    out, left, free = [0.0] * len(sizes), total, set(range(len(sizes)))
    while free:
        weight = sum(weights[i] for i in free)
        full = {i for i in free if left * weights[i] / weight > most_repeats * sizes[i]}
        for i in full or free:
            out[i] = most_repeats * sizes[i] if full else left * weights[i] / weight
        if not full:
            break
        left -= sum(out[i] for i in full)
        free -= full
    return out


def permuted(index: np.ndarray, size: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of 0..size-1: a Feistel network over the next
    power of four, stepped until the value falls inside the range."""
    half = np.maximum(1, np.ceil(np.log2(np.maximum(size, 2)) / 2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + seed[todo].astype(np.uint64) + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ (mixed >> np.uint64(32) & mask[todo])
        out[todo] = left << half[todo] | right
        todo = todo[out[todo] >= size[todo].astype(np.uint64)]
    return out.astype(np.int64)


def draw_counts(shares: list[Share], shards: int, seed: int) -> list[tuple]:
    """Blocks of each source in each output shard: multinomial draws, in proportion
    to what the sources still have to give. What a draw takes beyond that is drawn
    again from the others, so all draws together meet every target exactly."""
    left = np.array([s.slots for s in shares], np.int64)
    random = np.random.default_rng(seed)
    out, given = [], np.zeros(len(shares), np.int64)
    for shard in range(shards):
        wanted = int(left.sum()) // (shards - shard)
        count = 0 * left
        while missing := wanted - int(count.sum()):
            rest = left - count
            count = np.minimum(count + random.multinomial(missing, rest / rest.sum()), left)
        out += [(shard, i, int(given[i]), int(n)) for i, n in enumerate(count) if n]
        given, left = given + count, left - count
    return out


def mix_blocks(docs: DataFrame, weights=(5.0, 2.0, 1.0), repeat: float = 1.5, most_repeats: float = 2.0,
               seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
               source_col: str = "source") -> tuple[DataFrame, DataFrame, DataFrame]:
    """Plan a mix of ``repeat`` times all words. Returns three tables:

    * documents: ``doc_id``, ``size`` in words, ``source_size``, ``target``
      (both of its source) and ``start``, its place in the source's words;
    * pieces: the part of a document in each block of its source (``source``,
      ``block``, ``start`` of the document, ``from_word``, ``words``);
    * slots: the mix itself, ``shard`` and ``place`` with ``source`` and ``block``.

    Sources (null is one, and last) get ``weights`` in code-point order, over
    and over. All words of a source are packed into blocks of ``BLOCK_WORDS``
    in a hashed order of its documents; slots pick blocks by a pseudorandom
    permutation, a new one each time round, so no block comes twice before
    every block came once. A null text has no words. Reruns give the same mix.
    """
    spark = docs.sparkSession
    rows = checkpointed(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(text_col).alias("content")))
    sums = sorted(rows.groupBy("source").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")).collect(),
                  key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in sums]
    targets = target_words(sizes, [weights[i % len(weights)] for i in range(len(sums))], repeat * sum(sizes), most_repeats)
    shares = []
    for r, target in zip(sums, targets):
        blocks = -(-r["size"] // BLOCK_WORDS)
        shares.append(Share(r.source, r["size"], target, blocks, round(target * blocks / r["size"]) if blocks else 0))
    table = F.broadcast(spark.createDataFrame(
        [(i, s.source, s.size, s.target, s.blocks) for i, s in enumerate(shares)],
        "number int, source string, source_size long, target double, blocks long"))

    placed = spread_positions(rows, ["source"], ["doc_id", "content", "size"], "size", "start", sum(r.n for r in sums))
    placed = placed.join(table, placed["source"].eqNullSafe(table["source"])).drop(table["source"])
    first, last = F.expr(f"start div {BLOCK_WORDS}"), F.expr(f"(start + size - 1) div {BLOCK_WORDS}")
    pieces = placed.where("size > 0").select("number", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    begin = F.greatest("start", F.col("block") * BLOCK_WORDS)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * BLOCK_WORDS)
    pieces = pieces.select("number", "block", "start", (begin - F.col("start")).alias("from_word"), (end - begin).alias("words"))

    draws = spark.createDataFrame(draw_counts(shares, OUTPUT_SHARDS, seed), "shard int, number int, given long, n long")
    step = F.lit(CHUNK_SLOTS)
    slots = (draws.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, step.cast("long"))).alias("chunk"))
             .repartition("shard", "number", "chunk")
             .select("shard", "number", F.explode(F.sequence(
                 F.col("given") + F.col("chunk"),
                 F.col("given") + F.least(F.col("n"), F.col("chunk") + CHUNK_SLOTS) - 1)).alias("slot"))
             .join(table.select("number", "blocks"), "number"))

    def pick(slot: pd.Series, blocks: pd.Series, number: pd.Series) -> pd.Series:
        slot, blocks = slot.to_numpy(), blocks.to_numpy()
        return pd.Series(permuted(slot % blocks, blocks, slot // blocks * 1_000_003 + number.to_numpy() * 7919 + seed))

    pick = F.pandas_udf(pick, "long")
    slots = slots.select("shard", F.xxhash64("number", "slot", F.lit(seed)).alias("place"), "number",
                         pick("slot", "blocks", "number").alias("block"))
    return placed.drop("blocks"), pieces, slots


def taken_words(docs: DataFrame, **options) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target`` and ``taken`` (words of
    the document in the mix, repeats counted) of every row."""
    placed, pieces, slots = mix_blocks(docs, **options)
    times = slots.groupBy("number", "block").agg(F.count(F.lit(1)).alias("times"))
    taken = (pieces.join(times, ["number", "block"]).groupBy("number", "start")
             .agg(F.sum(F.col("words") * F.col("times")).alias("taken")))
    filled = placed.where("size > 0").join(taken, ["number", "start"], "left")
    empty = placed.where("size = 0").withColumn("taken", F.lit(0).cast("long"))
    return filled.unionByName(empty).select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))


def document_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """How often the words of each document come in a mix of 1.5 times the corpus."""
    return taken_words(documents(spark, table_dir))


def mixed_passages(docs: DataFrame, **options) -> DataFrame:
    """The mix as rows of ``documents``: each passage that it takes, as often as
    it takes it, with ``n_chars`` counted anew.

    A document whose blocks are all taken comes whole and unchanged; of others
    come the runs of neighbouring blocks that are taken, their words joined by
    one blank. Documents without words stay as they are.
    """
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "source", F.xxhash64("text").alias("content"))
    placed, pieces, slots = mix_blocks(docs, **options)
    times = slots.groupBy("number", "block").agg(F.count(F.lit(1)).alias("times"))
    taken = (pieces.join(times, ["number", "block"])
             .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "times"))))
    # Neighbouring blocks of a document share the difference of word and count.
    order = Window.partitionBy("number", "start", "copy").orderBy("from_word")
    run = (taken.withColumn("run", F.col("block") - F.row_number().over(order))
           .groupBy("number", "start", "copy", "run").agg(F.min("from_word").alias("from_word"), F.sum("words").alias("words")))
    spans = (run.groupBy("number", "start").agg(F.collect_list(F.struct("from_word", "words")).alias("spans")))
    found = placed.join(spans, ["number", "start"]).where("size > 0").select("doc_id", "content", "size", "spans")
    found = found.dropDuplicates(["doc_id", "content"]).withColumnsRenamed({"doc_id": "_id", "content": "_content"})
    text = F.col("row.text")
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    joined = (rows.join(found, rows["doc_id"].eqNullSafe(found["_id"]) & (rows["content"] == found["_content"]))
              .select("row", "size", F.explode(F.transform("spans", lambda s: F.when(
                  s["words"] == F.col("size"), text).otherwise(F.array_join(
                      F.slice(words, (s["from_word"] + 1).cast("int"), s["words"].cast("int")), " ")))).alias("passage")))
    columns = [F.col("passage").alias(c) if c == "text" else F.length("passage").cast("long").alias(c) if c == "n_chars"
               else F.col("row").getField(c).alias(c) for c in docs.columns]
    without = docs.where(F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)) == 0)
    return joined.select(*columns).unionByName(without)
