"""Positions and running sums within groups that may be heavily skewed.

A plain ``row_number() over (partition by g order by o)`` sends every row of
a group to one task; one bulk file or account can hold a large share of all
rows. ``number_rows`` instead sorts globally (range partitioning samples the
keys, so a hot group is spread over many partitions), stores the sorted rows
in the shared checkpoint folder (a second sort would sample other borders and
number other rows), counts rows per
(partition, group), turns those small counts into per-partition offsets,
and adds the offset to each row's index inside its partition. The count
table has at most one row per partition and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.session import checkpoint_root


def _cols(xs):
    return [F.col(x) if isinstance(x, str) else x for x in xs]


def number_rows(df: DataFrame, by: list[str], order: list, name: str = "pos",
                running: dict[str, str] | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row within its ``by`` group in
    ``order`` (ties broken arbitrarily but uniquely).

    ``running`` maps output column -> input column for running sums
    (inclusive of the current row) in the same order.
    """
    running = running or {}
    order_cols = _cols(order)
    sort_cols = [F.col(b).asc_nulls_first() for b in by] + order_cols
    checkpoint_root(df.sparkSession)
    tagged = (df.orderBy(*sort_cols)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint())
    key = by + ["_pid"]
    aggs = [F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first")]
    aggs += [F.sum(src).alias(f"_tot_{out}") for out, src in running.items()]
    stats = tagged.groupBy(*key).agg(*aggs)
    w = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_cnt").over(w), F.lit(0)))
    for out in running:
        stats = stats.withColumn(f"_base_{out}", F.coalesce(F.sum(f"_tot_{out}").over(w), F.lit(0)))
    renamed = {k: f"_key{i}" for i, k in enumerate(key)}
    stats = stats.select(*[F.col(k).alias(v) for k, v in renamed.items()], "_offset", "_first",
                         *[f"_base_{o}" for o in running])
    cond = [F.col(k).eqNullSafe(F.col(v)) for k, v in renamed.items()]
    joined = tagged.join(stats, on=cond, how="inner")
    out_df = joined.select(
        *[F.col(c) for c in df.columns],
        (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).alias(name),
        "_pid", "_mid", *[f"_base_{o}" for o in running],
    )
    if running:
        # Sum within the partition-local run of the group; the run is small
        # relative to the group because the global sort split the group.
        wl = (Window.partitionBy(*by, "_pid").orderBy("_mid")
              .rowsBetween(Window.unboundedPreceding, 0))
        for out, src in running.items():
            out_df = out_df.withColumn(out, F.col(f"_base_{out}") + F.sum(src).over(wl))
    return out_df.drop("_pid", "_mid", *[f"_base_{o}" for o in running])
