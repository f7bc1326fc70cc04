"""Groups of rows that are linked over any number of steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.session import checkpoint_root


def _hang_on_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Each node's neighbours are linked to its smallest one instead of to it.

    ``links`` are (node, other) with other < node. With ``both_ways`` the
    larger neighbours move, else the smaller ones and the node itself. The
    smallest neighbour is a grouped min joined back, so a node with very many
    links never lies in one task.
    """
    turned = links.select(F.col("other").alias("node"), F.col("node").alias("other"))
    around = links.unionByName(turned) if both_ways else links
    least = around.groupBy("node").agg(F.min("other").alias("least")) \
        .select(F.col("node"), F.least("node", "least").alias("least"))
    if both_ways:
        moved = turned.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    else:
        moved = links.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other")) \
            .unionByName(least.select("node", F.col("least").alias("other")))
    return moved.filter(F.col("node") != F.col("other")).distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node that each linked node is connected to.

    ``links`` has the columns ``node`` and ``other`` of any sortable type.
    Links are moved to ever smaller nodes until each group is a star around its
    smallest, which takes few rounds even for long chains. Roots themselves
    and nodes without links are not returned.
    """
    checkpoint_root(links.sparkSession)
    links = links.filter(F.col("node") != F.col("other")) \
        .select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct().checkpoint()
    while True:
        ends = links.select("node", F.lit(1).alias("child"), F.lit(0).alias("parent")).unionByName(
            links.select(F.col("other").alias("node"), F.lit(0).alias("child"), F.lit(1).alias("parent")))
        unfinished = ends.groupBy("node").agg(F.sum("child").alias("up"), F.max("parent").alias("down")) \
            .filter((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1)))
        if unfinished.isEmpty():
            return links.withColumnRenamed("other", "root")
        links = _hang_on_smallest(_hang_on_smallest(links, True), False).checkpoint()
