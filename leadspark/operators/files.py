"""File-level helpers: column intersection and union of lead files, mail
address mode, ZIP cluster members, training filters and CSV export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.operators.addresses import is_full_address


def common_columns(frames: list[DataFrame]) -> list[str]:
    """Columns present in every frame, in the first frame's order."""
    shared = reduce(lambda a, b: a & b, (set(f.columns) for f in frames))
    return [c for c in frames[0].columns if c in shared]


def union_files(frames: list[DataFrame], only_common: bool = False) -> DataFrame:
    """Rows of all frames by column name (missing columns as null), or of
    their common columns only."""
    if only_common:
        cols = common_columns(frames)
        frames = [f.select(*cols) for f in frames]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def mail_address_mode(leads: DataFrame, column: str = "mail_full_address", limit: float = 50.0) -> DataFrame:
    """Per file: share of non-full mailing addresses and the resulting mode
    ('street' when more than ``limit`` percent are not full addresses,
    else 'full'), decided by one grouped aggregate."""
    g = leads.groupBy("file_id").agg(
        (F.avg((~is_full_address(column)).cast("double")) * 100).alias("not_full_pct"))
    return g.withColumn("mode", F.when(F.col("not_full_pct") > limit, "street").otherwise("full"))


def cluster_members(clusters: DataFrame) -> DataFrame:
    """(cluster, sorted ZIP list) from a (zip, cluster) table; the ZIP
    reference has a fixed size, so each list is bounded."""
    return clusters.groupBy("cluster").agg(F.sort_array(F.collect_list("zip")).alias("zips"))


def drop_zero_amounts(df: DataFrame, column: str) -> DataFrame:
    """Rows whose amount is known and not zero (training filter)."""
    return df.filter(F.col(column).isNotNull() & (F.col(column) != 0))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """CSV export with a header; each task writes its own part."""
    df.write.mode(mode).option("header", True).option("escape", '"').csv(path)
