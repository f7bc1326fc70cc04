"""Near-duplicate documents by a chosen-path join on word shingles.

Two documents are linked if the Jaccard similarity of their sets of five-word
shingles is at least the threshold. Candidates are found as in a chosen-path
join: every set walks down a path of shingles that it samples by hash, so
similar sets tend to choose the same ones. Buckets that are still large are
split by the next sampled shingle; small ones are compared by brute force. The
whole walk is repeated until a pair at the threshold is met with the wanted
probability.

Sets that are equal are one class from the start. A pair is checked in the
first run in which it meets, on the full sets, and only counts of links and the
connected part leave the task, never the pairs of a bucket.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.llm.bpe import forget_transducers
from leadspark.llm.common import checkpointed, documents, stored, text_steps
from leadspark.llm.words import FACTOR, mixed, window_hashes, word_hashes

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.999
#: Sets in a bucket up to which it is compared by brute force at once.
SMALL = 100
#: Splits of a bucket at most. What is large after them is compared in blocks.
DEPTH = 3
BLOCK = 500
#: Groups of buckets per shuffle partition. A worker holds one group's sets at a time.
GROUPS_PER_TASK = 32


def runs_needed(threshold: float = THRESHOLD, recall: float = RECALL) -> int:
    """Walks after which a pair at the threshold has met with probability
    ``recall``, even where every bucket on its way was split to the end."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold ** DEPTH))


def shingle_sets(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text in a row, and their number.
    A text of one to four words is a single shingle."""
    words, counts = word_hashes(text)
    start, hashes = window_hashes(words, counts, SHINGLE)
    owner = np.repeat(np.arange(len(counts)), counts)[start]
    ends = np.cumsum(counts)
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE)):
        placed = mixed(words[ends[i] - counts[i]:ends[i]] + np.arange(counts[i]).astype(np.uint64))
        hashes, owner = np.append(hashes, np.bitwise_xor.reduce(placed)), np.append(owner, i)
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.bincount(owner[new], minlength=len(counts))


def _signatures(docs: DataFrame, steps: int) -> DataFrame:
    """Identity of each shingle set and the shingles it samples, as hashes."""
    seeds = mixed(np.arange(1, steps + 1).astype(np.uint64) * FACTOR)

    def sign(batches):
        for batch in text_steps(batches):
            hashes, counts = shingle_sets(batch.column("text"))
            some = np.flatnonzero(counts)
            first = (np.cumsum(counts) - counts)[some]
            chosen = np.zeros((len(counts), steps), np.uint32)
            identity = np.zeros((2, len(counts)), np.int64)
            if len(some):
                for i, seed in enumerate(seeds):
                    chosen[some, i] = np.minimum.reduceat((hashes ^ seed) * FACTOR >> np.uint64(32), first)
                for i in range(2):
                    identity[i, some] = np.add.reduceat(mixed(hashes + np.uint64(i)), first).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), pa.array(identity[0]), pa.array(identity[1]),
                 pa.array([row.tobytes() for row in chosen], pa.binary())], ["doc_id", "shingles", "h1", "h2", "chosen"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, shingles long, h1 long, h2 long, chosen binary")


def _paths(sets: DataFrame, runs: int) -> DataFrame:
    """Bucket of each set in each run (``run``, ``path``), without lone sets."""
    step = lambda depth: F.conv(F.hex(F.substring("chosen", (F.col("run") * DEPTH + depth) * 4 + F.lit(1), F.lit(4))), 16, 10)
    at = (sets.select("rep", "chosen", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"))
          .withColumn("path", F.xxhash64("run", step(0))))
    done = None
    for depth in range(1, DEPTH + 1):
        sizes = at.groupBy("run", "path").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        at = checkpointed(at.join(sizes, ["run", "path"]))
        small = at.where((F.col("n") <= SMALL) | F.lit(depth == DEPTH))
        done = small if done is None else done.unionByName(small)
        if depth < DEPTH:
            at = at.where(F.col("n") > SMALL).drop("n").withColumn("path", F.xxhash64("path", step(depth)))
    return done


def _blocks(members: DataFrame) -> DataFrame:
    """Give each member of a bucket its places in the bucket's block pairs.

    A bucket of one block has the pair (0, 0). Otherwise a member of block b
    goes to all pairs (a, b) and (b, c), so no task gets more than two blocks.
    """
    count = F.ceil(F.col("n") / BLOCK).cast("int")
    mine = F.pmod(F.xxhash64("rep", "path"), F.col("blocks")).cast("int")
    members = members.withColumn("blocks", count).withColumn("block", mine)
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return (members.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
            .withColumn("task", F.pmod(F.xxhash64("path", "low", "high"), F.lit(1 << 20))))


def _buckets(table: pa.Table):
    """Row numbers of each bucket (path and block pair) of a table."""
    path, low, high = (table[c].to_numpy() for c in ("path", "low", "high"))
    order = np.lexsort((table["rep"].to_numpy(), high, low, path))
    new = np.flatnonzero((np.diff(path[order]) != 0) | (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0)) + 1
    return [rows for rows in np.split(order, new) if len(rows) > 1]


def _open_pairs(run: int, block: np.ndarray, low: int, high: int, paths: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Pairs of a bucket to check here: not met in an earlier run, in this pair
    of blocks, and with enough sampled shingles in common to reach the
    threshold (five standard deviations of leeway)."""
    n = len(block)
    open_ = np.triu(np.ones((n, n), bool), 1)
    if low != high:
        open_ &= block[:, None] != block[None, :]
    for r in range(run):
        open_ &= (paths[:, None, r] != paths[None, :, r]) | (paths[:, None, r] == 0)
    steps = chosen.shape[1]
    common = np.zeros((n, n), np.int16)
    for s in range(steps):
        common += chosen[:, None, s] == chosen[None, :, s]
    least = THRESHOLD * steps - 5 * math.sqrt(THRESHOLD * (1 - THRESHOLD) * steps)
    return open_ & (common >= least)


def _similar(sets: list[np.ndarray], pairs: np.ndarray) -> np.ndarray:
    """Which of the marked pairs reach the threshold, on the full sets."""
    out = np.zeros_like(pairs)
    left, right = np.nonzero(pairs)
    if len(left) <= 4 * len(sets):
        for a, b in zip(left, right):
            x, y = sets[a], sets[b]
            place = np.minimum(np.searchsorted(y, x), len(y) - 1)
            common = int((y[place] == x).sum())
            out[a, b] = common >= THRESHOLD * (len(x) + len(y) - common)
        return out
    sizes = np.array([len(s) for s in sets])
    values, of, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = times[of] > 1
    column = np.cumsum(times > 1)[of[shared]] - 1
    owner = owner[shared]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        rows = slice(*np.searchsorted(column, [begin, begin + 4096]))
        held = np.zeros((len(sets), 4096), np.float32)
        held[owner[rows], column[rows] - begin] = 1
        common += held @ held.T
    return pairs & (common >= THRESHOLD * (sizes[:, None] + sizes[None, :] - common))


def _roots(links: np.ndarray) -> np.ndarray:
    """Smallest member that each member is connected with."""
    both = links | links.T
    root = np.arange(len(links))
    while True:
        lowest = np.where(both, root[None, :], len(root)).min(axis=1)
        new = np.minimum(root, lowest)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Class and number of links of every document.

    Returns ``doc_id``, ``class_id`` (the smallest id that the document is
    connected with by links), ``n_links`` (other rows with a similarity of 0.8
    or more, copies included) and ``shingles``. Documents without words link to
    nothing and have ``class_id`` = ``doc_id``. Ids are whole numbers; repeated
    rows count as copies; a null id is not linked. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    runs = runs_needed()
    signed = stored(_signatures(rows, runs * DEPTH))
    linkable = signed.where("shingles > 0 and doc_id is not null")
    sets = linkable.groupBy("h1", "h2").agg(F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"))
    chosen = linkable.join(sets.select("h1", "h2", "rep"), ["h1", "h2"]).where("doc_id = rep").select("rep", "chosen").distinct()

    members = checkpointed(_paths(chosen, runs))
    paths = members.groupBy("rep").agg(F.map_from_entries(F.collect_list(F.struct("run", "path"))).alias("by_run"))
    paths = paths.select("rep", F.transform(F.sequence(F.lit(0), F.lit(runs - 1)),
                                            lambda r: F.coalesce(F.col("by_run")[r], F.lit(0).cast("long"))).alias("paths"))
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = (_blocks(members).withColumn("task", F.pmod("task", F.lit(GROUPS_PER_TASK * tasks)))
              .select("task", "run", "path", "block", "low", "high", "rep", "chosen").join(paths, "rep"))

    def columns(table):
        chosen = np.frombuffer(b"".join(table["chosen"].to_pylist()), np.uint32).reshape(table.num_rows, -1)
        paths = table["paths"].combine_chunks()
        paths = (paths.chunk(0) if isinstance(paths, pa.ChunkedArray) else paths).flatten().to_numpy().reshape(table.num_rows, -1)
        return chosen, paths, table["run"].to_numpy(), table["block"].to_numpy(), table["low"].to_numpy(), table["high"].to_numpy()

    def choose(table):
        forget_transducers()
        chosen, paths, run, block, low, high = columns(table)
        wanted = np.zeros(table.num_rows, bool)
        for rows in _buckets(table):
            i = rows[0]
            pairs = _open_pairs(run[i], block[rows], low[i], high[i], paths[rows], chosen[rows])
            wanted[rows] = pairs.any(axis=0) | pairs.any(axis=1)
        paths = table["paths"].cast(pa.list_(pa.int64()))
        return table.set_column(table.schema.get_field_index("paths"), "paths", paths).filter(pa.array(wanted))

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.schema)
    wanted = checkpointed(placed.groupBy("task").applyInArrow(choose, kinds))

    def collect_sets(batches):
        forget_transducers()
        for batch in text_steps(batches):
            hashes, counts = shingle_sets(batch.column("text"))
            parts = np.split(hashes, np.cumsum(counts)[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("rep"), pa.array([p.tobytes() for p in parts], pa.binary())], ["rep", "hashes"])

    texts = rows.withColumnRenamed("doc_id", "rep").join(wanted.select("rep").distinct(), "rep").dropDuplicates(["rep"])
    held = texts.mapInArrow(collect_sets, "rep long, hashes binary")
    sizes = sets.select("rep", "copies")

    def verify(table):
        forget_transducers()
        chosen, paths, run, block, low, high = columns(table)
        rep, copies = table["rep"].to_numpy(), table["copies"].to_numpy()
        hashes = table["hashes"]
        out = []
        for rows in _buckets(table):
            i = rows[0]
            pairs = _open_pairs(run[i], block[rows], low[i], high[i], paths[rows], chosen[rows])
            links = _similar([np.frombuffer(hashes[int(r)].as_py(), np.uint64) for r in rows], pairs)
            linked = np.flatnonzero(links.any(axis=0) | links.any(axis=1))
            both = links | links.T
            root = _roots(links)
            out += [(int(rep[rows[a]]), int(copies[rows][both[a]].sum()), int(rep[rows[root[a]]])) for a in linked]
        return pa.table({n: pa.array([o[i] for o in out], pa.int64()) for i, n in enumerate(("rep", "links", "root"))})

    found = checkpointed(wanted.join(sizes, "rep").join(held, "rep").groupBy("task")
                         .applyInArrow(verify, "rep long, links long, root long"))
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    classes = connected_classes(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    known = (sets.join(links, "rep", "left").join(classes, "rep", "left")
             .select("h1", "h2", F.coalesce("class_id", "rep").alias("class_id"),
                     (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")))
    linked = linkable.join(known, ["h1", "h2"])
    alone = (signed.where("shingles = 0 or doc_id is null")
             .withColumn("class_id", F.col("doc_id")).withColumn("n_links", F.lit(0).cast("long")))
    columns_out = ["doc_id", "class_id", "n_links", "shingles"]
    return linked.select(columns_out).unionByName(alone.select(columns_out))


def connected_classes(links: DataFrame) -> DataFrame:
    """``rep`` and ``class_id``, the smallest id it is connected with, for links
    ``a`` - ``b``. Each round ties all neighbours of a node to their smallest,
    in turn the larger and the smaller ones, until nothing changes."""
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        edges = checkpointed(smaller.select("e.a", "e.b").where("a <> b").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("rep"), F.col("b").alias("class_id"))
        before = now


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates, in the same columns: the
    one with the smallest id. Documents without words or id all stay."""
    classes = near_duplicates(docs).where("class_id < doc_id").select("doc_id").distinct()
    return docs.join(classes, "doc_id", "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Near-duplicate class and number of similar documents of every document."""
    return near_duplicates(documents(spark, table_dir))
