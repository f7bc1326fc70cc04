"""Positions within groups of any size, without a window over a whole group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one window task numbers, on average.
BUCKET_ROWS = 20_000


def spread_positions(rows: DataFrame, by: list[str], key: list[str], value: str, name: str, total_rows: int) -> DataFrame:
    """Add ``name``: the sum of ``value`` over all earlier rows of the ``by`` group.

    Rows stand in the pseudorandom order of a hash of their ``key``, which is
    the same on every run. Each group is cut into hash buckets that are summed
    apart; a table with one row per group and bucket adds what lies before.
    ``rows`` is read twice, so it should be a stored table.
    """
    buckets = -(-total_rows // BUCKET_ROWS) or 1
    rows = (rows.withColumn("_order", F.xxhash64(*key))
            .withColumn("_bucket", F.pmod("_order", F.lit(buckets))))
    group = [F.coalesce(F.col(b).cast("string"), F.lit("\0null")).alias(f"_by{i}") for i, b in enumerate(by)]
    rows = rows.select("*", *group)
    names = [f"_by{i}" for i in range(len(by))]
    before = Window.unboundedPreceding, -1
    sums = rows.groupBy(*names, "_bucket").agg(F.sum(value).alias("_sum"))
    sums = sums.select(*names, "_bucket", F.coalesce(
        F.sum("_sum").over(Window.partitionBy(*names).orderBy("_bucket").rowsBetween(*before)), F.lit(0)).alias("_before"))
    within = F.sum(value).over(Window.partitionBy(*names, "_bucket").orderBy("_order", *key).rowsBetween(*before))
    return (rows.withColumn("_within", F.coalesce(within, F.lit(0))).join(sums, [*names, "_bucket"])
            .withColumn(name, F.col("_before") + F.col("_within"))
            .drop(*names, "_order", "_bucket", "_before", "_within"))
