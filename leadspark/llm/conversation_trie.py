"""Prefix trie of conversations, built by halving its height.

Conversations that begin alike share nodes, so the trie tells how much text a
trainer or a server with a prefix cache can save. A trie of height h is cut at
half its depth, as in the van Emde Boas layout: every sequence gives one prefix
for the upper trie and one rest for the lower tree that hangs from that prefix.
Both halves are in one table and are cut again together, so a trie of depth d
takes log2(d) steps down, and as many up, whatever the number of conversations.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadspark.llm.common import checkpointed, stored

WORD = r"[^\x20\x09-\x0D]+"
ROOT = "root"
#: Ids that differ only in so many low bits are joined to one text before hashing.
ID_BITS = 12


def conversation_paths(turns: DataFrame, conversations: DataFrame | None, id_col: str, turn_col: str,
                       role_col: str, text_col: str) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``path``, its prefixes from the root on.

    A prefix has a ``name``, the same wherever the same turns come first, a
    ``depth`` and the ``words`` of its last text. Names are 128-bit digests, so
    a path holds about 50 bytes a turn and no text.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    rows = turns.select(F.col(id_col).alias("conv_id"), F.col(turn_col).alias("turn"), role.alias("role"),
                        F.md5(F.concat_ws(":", F.length(role), role, text)).alias("said"),
                        F.size(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).cast("long").alias("words"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "said")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("depth", F.row_number().over(in_order).cast("long")).select(
        "conv_id", "depth", "words", F.concat_ws(":", *[F.bit_xor(F.xxhash64(*salted)).over(so_far)
                                                       for salted in (("depth", "said"), ("said", "depth"))]).alias("name"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_col).alias("conv_id")).distinct(), allowMissingColumns=True)
    root = F.struct(F.lit(0).cast("long").alias("depth"), F.lit(ROOT).alias("name"), F.lit(0).cast("long").alias("words"))
    found = F.collect_list(F.when(F.col("name").isNotNull(), F.struct("depth", "name", "words")))
    return rows.groupBy("conv_id").agg(F.concat(F.array(root), F.sort_array(found)).alias("path"))


def trie_nodes(paths: DataFrame) -> tuple[DataFrame, list[tuple[int, DataFrame]]]:
    """Cut paths at half their depth until every piece is one node.

    Returns the nodes (``tree``: the parent's name) and, for each height of the
    halves, the prefixes at which trees were cut, with the names on their way.
    """
    longest = paths.agg(F.max(F.size("path"))).first()[0] or 1
    pieces = stored(paths.groupBy("path").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"))
                    .withColumn("tree", F.lit(None).cast("string")))
    cuts, height = [], 1 << (longest - 1).bit_length()
    while height > 1:
        height //= 2
        last = F.element_at("path", height)
        upper = F.struct("tree", F.slice("path", 1, height).alias("path"))
        lower = F.struct(last["name"].alias("tree"), F.slice("path", height + 1, height).alias("path"))
        cut = F.size("path") > height
        cuts.append((height, pieces.where(cut).groupBy(last["name"].alias("tree")).agg(
            F.any_value(F.slice("path", 1, height)["name"]).alias("above"))))
        halves = F.when(cut, F.array(upper, lower)).otherwise(F.array(F.struct("tree", "path")))
        pieces = stored(pieces.select(F.explode(halves).alias("half"), "n_convs", "conv_id")
                        .groupBy("half.tree", "half.path").agg(F.sum("n_convs").alias("n_convs"),
                                                               F.min("conv_id").alias("conv_id")))
    return pieces.select("tree", F.col("path")[0].alias("node"), "n_convs", "conv_id").select(
        "tree", "node.*", "n_convs", "conv_id"), cuts


def graft_totals(totals: DataFrame, cuts: list[tuple[int, DataFrame]], sums: list[str]) -> DataFrame:
    """Sum the columns ``sums`` of ``totals`` (``name``, ``tree``) over every node's subtree.

    Trees of one height are joined in pairs: what a lower tree holds is added to
    all nodes on the way to the prefix from which it hangs.
    """
    for _, cut in reversed(cuts):
        lower = totals.groupBy("tree").agg(*[F.sum(c).alias(c) for c in sums])
        added = cut.join(lower, "tree").select(F.explode("above").alias("name"), F.lit(None).cast("string").alias("tree"), *sums)
        totals = checkpointed(totals.unionByName(added).groupBy("name").agg(
            F.max("tree").alias("tree"), *[F.sum(c).alias(c) for c in sums]))
    return totals


def end_digests(paths: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ids of the conversations that end at each node.

    Ids are joined in short runs first, so a node at which very many
    conversations end is hashed run by run and never held whole.
    """
    ids = paths.where("conv_id is not null").select(F.element_at("path", -1)["name"].alias("name"), "conv_id")
    runs = ids.groupBy("name", F.shiftright("conv_id", ID_BITS).alias("run")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    return (runs.repartition("name").sortWithinPartitions("name", "run").select("name", "ids")
            .mapInArrow(_hash_runs, "name string, ends_sha256 string"))


def _hash_runs(batches):
    name, digest = None, None
    for batch in batches:
        names, found = [], []
        for next_name, ids in zip(batch.column("name").to_pylist(), batch.column("ids").to_pylist()):
            if next_name == name:
                digest.update(b",")
            else:
                if name is not None:
                    names.append(name)
                    found.append(digest.hexdigest())
                name, digest = next_name, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(found, pa.string())], ["name", "ends_sha256"])
    if name is not None:
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([digest.hexdigest()])], ["name", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, id_col: str = "conv_id",
                      turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``conversations`` may name ids beyond those in ``turns``: they count as
    conversations without turns. Turns stand in the order of ``turn_col`` (null
    first, ties by role, then by a digest of the text); a null role or text is
    empty, and a repeated row is a turn of its own. Rows with a null id form one
    conversation, which counts but isn't named. No conversations give no rows;
    further columns take no part.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves``, ``saved_tokens`` (words that
    members after the first repeat, summed over the subtree) and ``ends_sha256``.
    """
    paths = stored(conversation_paths(turns, conversations, id_col, turn_col, role_col, text_col))
    nodes, cuts = trie_nodes(paths)
    children = nodes.where("tree is not null").groupBy("tree").agg(F.count(F.lit(1)).alias("n_children")).withColumnRenamed("tree", "name")
    nodes = checkpointed(nodes.join(children, "name", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))
    own = nodes.select("name", "tree", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                       ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"))
    totals = graft_totals(own, cuts, ["n_leaves", "saved_tokens"]).drop("tree")
    parents = nodes.select(F.col("name").alias("tree"), F.col("conv_id").alias("parent_conv_id"))
    nothing = hashlib.sha256(b"").hexdigest()
    return (nodes.join(totals, "name").join(end_digests(paths), "name", "left").join(parents, "tree", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256")))
