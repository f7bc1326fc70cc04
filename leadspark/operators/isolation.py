"""Outliers by isolation trees: a row that few random cuts set apart is rare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.operators.sampling import row_uniform
from leadspark.operators.stats import exact_quantiles
from leadspark.session import checkpoint_root

KEY = ["file_id", "line_no"]
TREES, SAMPLE = 50, 256
ROWS_AT_ONCE = 50_000
TREE_SCHEMA = ("file_id string, tree int, dim array<int>, cut array<double>, child array<int>, cuts array<double>, "
               "usual double")


def _tree_functions():
    """The functions that grow a tree and that score rows by a file's trees.
    Built here so they are shipped by value."""
    from itertools import compress

    import numpy as np
    import pandas as pd

    usual = []  # usual_cuts by number of rows

    def usual_cuts(n: int) -> float:
        """Cuts that set one of n random rows apart, on average."""
        return 0.0 if n < 2 else 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n if n > 2 else 1.0

    def grow(points, tree):
        """One tree. Its few points are kept as plain lists, one for each
        dimension, as array operations cost more than they save at this size."""
        n, rng = len(points), np.random.default_rng([int(tree), len(points)])
        columns = points.T.tolist()
        deepest = int(np.ceil(np.log2(max(n, 2))))
        dim, cut, child, cuts = [-1], [0.0], [0], [0.0]
        open_nodes = [(0, columns, 0)]
        while open_nodes:
            node, own, depth = open_nodes.pop()
            ranges = [(d, low, high) for d, c in enumerate(own) if (low := min(c)) < (high := max(c))] if depth < deepest else []
            if not ranges:
                cuts[node] = depth + usual[len(own[0])]
                continue
            at, low, high = ranges[rng.integers(0, len(ranges))]
            border = low + (high - low) * rng.random()
            dim[node], cut[node], child[node] = at, border, len(dim)
            below = [x <= border for x in own[at]]
            above = [not x for x in below]
            for side in (below, above):
                open_nodes.append((len(dim), [list(compress(c, side)) for c in own], depth + 1))
                for column, start in ((dim, -1), (cut, 0.0), (child, 0), (cuts, 0.0)):
                    column.append(start)
        return dim, cut, child, cuts, usual[n]

    def grow_all(key, rows):
        rows = rows.sort_values(["tree", "order"])
        points, (trees, starts) = np.stack(rows.vec), np.unique(rows.tree, return_index=True)
        usual.extend(usual_cuts(n) for n in range(len(usual), len(points) + 1))
        return pd.DataFrame([(*key, t, *grow(own, t)) for t, own in zip(trees, np.split(points, starts[1:]))],
                            columns=["file_id", "tree", "dim", "cut", "child", "cuts", "usual"])

    def score(key, rows, trees):
        out = rows[["file_id", "line_no"]].assign(rarity=None)
        if len(rows) and len(trees):
            points, every = np.stack(rows.vec), np.arange(len(rows))
            total = np.zeros(len(rows))
            for t in trees.sort_values("tree").itertuples():
                at = np.zeros(len(rows), dtype=int)
                while (inner := t.dim[at] >= 0).any():
                    above = points[every, t.dim[at]] > t.cut[at]
                    at = np.where(inner, t.child[at] + above, at)
                total += t.cuts[at]
            out["rarity"] = 2.0 ** (-total / max(trees.usual.sum(), 1e-9))
        return out

    return grow_all, score


def isolation_trees(train: DataFrame, trees: int = TREES, sample: int = SAMPLE) -> DataFrame:
    """Trees for each file, each grown on about ``sample`` of its rows (with ``vec``).

    A file's trees are grown together, and files are dealt to all cores: growing
    takes far longer than the size of the rows suggests.
    """
    sizes = train.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    drawn = train.join(sizes, "file_id").select(
        "file_id", "vec", F.xxhash64(*KEY, "vec").alias("order"), (F.lit(sample) / F.col("n")).alias("share"),
        F.explode(F.sequence(F.lit(0), F.lit(trees - 1))).alias("tree")) \
        .filter(row_uniform(11, "order", "tree") < F.col("share")).drop("share")
    return drawn.repartition(4 * train.sparkSession.sparkContext.defaultParallelism, "file_id") \
        .groupBy("file_id").applyInPandas(_tree_functions()[0], TREE_SCHEMA)


def rarity(rows: DataFrame, trees: DataFrame) -> DataFrame:
    """(file_id, line_no, rarity): 0 to 1, higher for rows that fewer cuts set
    apart; null for rows of files without trees. Large files are scored in parts."""
    parts = rows.groupBy("file_id").agg(F.ceil(F.count(F.lit(1)) / ROWS_AT_ONCE).alias("parts"))
    left = rows.join(parts, "file_id").select(*KEY, "vec", F.pmod(F.xxhash64(*KEY), F.col("parts")).alias("part"))
    right = trees.join(parts, "file_id").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return left.groupBy("file_id", "part").cogroup(right.groupBy("file_id", "part")).applyInPandas(
        _tree_functions()[1], "file_id string, line_no long, rarity double")


def isolation_outliers(test: DataFrame, train: DataFrame, q: float = 0.95) -> DataFrame:
    """Flag test rows that are rarer than the ``q`` quantile of their file's
    training rows. Both need a ``vec``; rows without one are left out, and rows
    of a file without training rows get nulls."""
    checkpoint_root(test.sparkSession)
    test, train = (side.filter(F.col("vec").isNotNull()).select(*KEY, "vec") for side in (test, train))
    trees = isolation_trees(train).checkpoint()
    limit = exact_quantiles(rarity(train, trees), "rarity", [q], by=["file_id"], prefix="limit")
    return rarity(test, trees).join(limit, "file_id", "left") \
        .select(*KEY, "rarity", (F.col("rarity") > F.col("limit0")).alias("is_outlier"))
