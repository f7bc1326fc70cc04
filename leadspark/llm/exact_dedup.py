"""Exact duplicate removal by sorting the documents' contents."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadspark.llm.common import documents, stored


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                normalise: Callable[[Column], Column] | None = None,
                carry: Column | None = None) -> DataFrame:
    """Mark all but one of the rows whose (normalised) texts are identical.

    Sampled splitters range-partition the rows by content, each task sorts its
    range on disk as needed, and every text is compared in full with the one
    before it. The id is part of the sort key: it puts the row that stays
    (``keep`` the smallest or largest id) first, and it lets a text with very
    many copies stretch over several tasks. Runs that meet at a task border
    are joined through a table with two rows a task.

    Returns per row ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and, if a struct ``carry`` is given, that struct as ``row``
    and the compared text as ``content``. A null text counts as empty; a null id
    is kept only if its group has no other; of repeated rows exactly one is
    kept; an empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (normalise(text) if normalise else text).alias("content"),
                       *([] if carry is None else [carry.alias("row")]))
    by_id = F.desc_nulls_last("doc_id") if keep == "largest" else F.asc_nulls_last("doc_id")
    # Splitters are sampled to the driver, so they hold a short prefix and a
    # hash of the text instead of all of it.
    key = [F.substring("content", 1, 16), F.xxhash64("content")]
    ordered = (rows.repartitionByRange(*key, by_id).sortWithinPartitions(*key, "content", by_id)
               .withColumn("text_sha256", F.sha2("content", 256)))
    kind = rows.schema["doc_id"].dataType.simpleString()
    carried = [] if carry is None else ["row", "content"]
    kinds = "".join(f"{c} {rows.schema[c].dataType.simpleString()}, " for c in carried)
    runs = stored(ordered.mapInArrow(
        _neighbour_comparison(carried),
        f"{kinds}doc_id {kind}, text_sha256 string, part int, run long, starts boolean, keep_id {kind}"))

    sizes = runs.groupBy("part", "run").agg(F.count(F.lit(1)).alias("n"), F.first("keep_id").alias("keep_id"),
                                            F.first("text_sha256").alias("text_sha256"))
    last = runs.groupBy("part").agg(F.max("run").alias("last"))
    edges = sizes.join(F.broadcast(last), "part").where((F.col("run") == 0) | (F.col("run") == F.col("last")))
    # At most two rows a task from here on, so one window can see them all.
    in_order = Window.orderBy("part", "run")
    edges = edges.withColumn("new", F.lag("text_sha256").over(in_order).eqNullSafe(F.col("text_sha256")) == F.lit(False))
    edges = edges.withColumn("chain", F.sum(F.col("new").cast("long")).over(in_order))
    chain = Window.partitionBy("chain")
    edges = edges.select("part", "run", F.sum("n").over(chain).alias("n"),
                         F.first("keep_id").over(chain.orderBy("part", "run")).alias("keep_id"),
                         F.col("new").alias("opens"))
    inner = (sizes.where("n > 1").join(F.broadcast(edges.select("part", "run")), ["part", "run"], "left_anti")
             .select("part", "run", "n", "keep_id", F.lit(True).alias("opens")))
    groups = edges.unionByName(inner).withColumnRenamed("keep_id", "group_keep").withColumn("known", F.lit(True))
    return (runs.join(groups, ["part", "run"], "left")
            .select("doc_id", F.when(F.col("known"), F.col("group_keep")).otherwise(F.col("doc_id")).alias("keep_id"),
                    F.coalesce("n", F.lit(1)).alias("group_size"),
                    (F.col("starts") & F.coalesce("opens", F.lit(True))).alias("kept"), "text_sha256",
                    *carried))


def _neighbour_comparison(carried: list[str]):
    """A function that numbers the runs of equal texts in one sorted range."""
    return lambda batches: _compare_neighbours(batches, carried)


def _compare_neighbours(batches, carried):
    part, run, before, keep = TaskContext.get().partitionId(), -1, None, None
    for batch in batches:
        n = batch.num_rows
        if not n:
            continue
        text, ids = batch.column("content"), batch.column("doc_id")
        new = np.ones(n, bool)
        new[0] = before is None or text[0].as_py() != before
        new[1:] = ~pc.equal(text.slice(1), text.slice(0, n - 1)).to_numpy(zero_copy_only=False)
        runs = run + np.cumsum(new)
        first = np.maximum.accumulate(np.where(new, np.arange(1, n + 1), 0))
        keeps = pa.concat_arrays([pa.array([keep], ids.type), ids]).take(pa.array(first))
        run, before, keep = int(runs[-1]), text[n - 1].as_py(), keeps[n - 1].as_py()
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in carried), ids, batch.column("text_sha256"), pa.array(np.full(n, part, np.int32)),
             pa.array(runs), pa.array(new), keeps],
            [*carried, "doc_id", "text_sha256", "part", "run", "starts", "keep_id"])


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """The documents without exact copies, in their own columns."""
    others = F.struct(F.col(text_col).isNull().alias("is_null"), F.struct(
        *[c for c in docs.columns if c != text_col]).alias("columns"))
    kept = mark_copies(docs, id_col, text_col, keep, carry=others).where("kept")
    text = F.when(~F.col("row.is_null"), F.col("content"))
    return kept.select(*[(text if c == text_col else F.col("row.columns").getField(c)).alias(c) for c in docs.columns])


def document_copies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Group of identical texts of every document; the newest (largest) id stays."""
    return mark_copies(documents(spark, table_dir), keep="largest")
