"""Exact nearest neighbours between two tables of vectors.

Space is cut into cells with about as many points each. A query looks into the
cell nearest to it first; the distance of the neighbours found there says which
other cells can still hold a nearer point, and only those are searched. Within a
cell, points lie in small leaves that are chosen in the same way, so a query
meets few points however many there are. No pair of rows is written but those
found.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.session import checkpoint_root

#: Distinct points of an average cell, and cells at most (their borders are sent to every task).
CELL_POINTS = 20_000
MAX_CELLS = 8_192
#: Points from which the borders are learnt; all points are placed and searched.
SAMPLE_POINTS = 100_000
#: Queries that one task compares with a cell at once.
TASK_QUERIES = 50_000
STEP_DISTANCES = 100_000
#: Points that a query is compared with at once.
LEAF_POINTS = 64

FOUND = "query array<double>, distance double, vec array<double>, n long, hits long"


def _cuts(sample: np.ndarray, levels: int) -> tuple[np.ndarray, np.ndarray]:
    """Axis and place of each cut of a balanced tree: the median of the axis along which points vary most."""
    axis, place = np.zeros(2 ** levels - 1, np.int64), np.zeros(2 ** levels - 1)
    parts = [sample]
    for node in range(len(axis)):
        part = parts[node]
        if len(part):
            axis[node] = np.argmax(part.std(0))
            along = part[:, axis[node]]
            place[node] = np.median(along)
            if place[node] == along.max() > along.min():  # many equal values at the upper end
                place[node] = along[along < place[node]].max()
        right = part[:, axis[node]] > place[node]
        parts += [part[~right], part[right]]
        parts[node] = None
    return axis, place


def _placing(axis: np.ndarray, place: np.ndarray, levels: int):
    @F.pandas_udf("int")
    def cell(vec: pd.Series) -> pd.Series:
        x = np.stack(vec.to_numpy()) if len(vec) else np.zeros((0, 1))
        node = np.zeros(len(x), np.int64)
        for _ in range(levels):
            node = 2 * node + 1 + (x[np.arange(len(x)), axis[node]] > place[node])
        return pd.Series(node - (2 ** levels - 1))
    return cell


def _gap(x: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Distance of each point to each box."""
    return np.sqrt(sum((v - np.clip(v, low[:, d], high[:, d])) ** 2 for d, v in enumerate(x.T[:, :, None])))


def _near_cells(cells: np.ndarray, low: np.ndarray, high: np.ndarray, further: bool):
    """Cells to search: the nearest one, or all others within the distance ``reach``."""
    def visit(vec: pd.Series, reach: pd.Series) -> pd.Series:
        out, step = [], max(1, STEP_DISTANCES // low.size)
        for at in range(0, len(vec), step):
            gap = _gap(np.stack(vec.iloc[at:at + step].to_numpy()), low, high)
            first = gap.argmin(1)
            if further:
                # A little more than the distance, as both are rounded.
                near = gap <= reach.iloc[at:at + step].to_numpy()[:, None] * (1 + 1e-9)
                near[np.arange(len(first)), first] = False
                out += [cells[row] for row in near]
            else:
                out += [cells[[i]] for i in first]
        return pd.Series(out, dtype=object)
    return F.pandas_udf(visit, "array<int>")


def _leaves(points: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Points halved along their widest axis until about ``size`` are together.

    Returns the place of each leaf's points, one row per leaf, and which of them
    count: some points come twice, so that all leaves are equally large.
    """
    leaves = 1 << max(0, (len(points) - 1) // size).bit_length()
    more = -len(points) % leaves
    own = np.concatenate([np.arange(len(points)), np.linspace(0, len(points) - 1, more).astype(int)])
    place, blocks = np.arange(len(own)), 1
    while blocks < leaves:
        place = place.reshape(blocks, -1)
        x = points[own[place]]
        along = np.take_along_axis(x, x.std(1).argmax(1)[:, None, None], 2)[:, :, 0]
        place = np.take_along_axis(place, np.argpartition(along, place.shape[1] // 2, axis=1), 1)
        blocks *= 2
    place = place.reshape(leaves, -1)
    return own[place], place < len(points)


def _distance(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    total = 0.0
    for d in range(x.shape[-1]):
        gap = x[..., d] - y[..., d]
        total = total + gap * gap
    return np.sqrt(total)


def _nearest_points(x: np.ndarray, reach: np.ndarray, y: np.ndarray, k: int):
    """Query, point and distance of the ``k`` nearest points of each query within its reach, ties in the points' order.

    The leaf nearest to a query shows how far its neighbours can be; only leaves within that distance are compared.
    """
    leaf, counts = _leaves(y, max(LEAF_POINTS, 2 * k))
    low, high, size = y[leaf].min(1), y[leaf].max(1), leaf.shape[1]
    parts, step = [], max(1, STEP_DISTANCES // max(leaf.size // size, size))
    for at in range(0, len(x), step):
        q = x[at:at + step]
        gap = _gap(q, low, high)
        first = gap.argmin(1)
        here = np.where(counts[first], _distance(q[:, None], y[leaf[first]]), np.inf)
        limit = reach[at:at + step]
        if size >= k:
            limit = np.minimum(limit, np.partition(here, k - 1, axis=1)[:, k - 1])
        # A little more than the distance, as both are rounded.
        query, where = np.nonzero(gap <= limit[:, None] * (1 + 1e-9))
        found = []
        for i in range(0, len(query), max(1, STEP_DISTANCES // size)):
            row, near = query[i:i + max(1, STEP_DISTANCES // size)], where[i:i + max(1, STEP_DISTANCES // size)]
            distance = _distance(q[row][:, None], y[leaf[near]])
            hit, col = np.nonzero(counts[near] & (distance <= limit[row][:, None]))
            found.append((row[hit], leaf[near[hit], col], distance[hit, col]))
        if found:
            row, point, distance = (np.concatenate(f) for f in zip(*found))
            order = np.lexsort((point, distance, row))
            row, point, distance = row[order], point[order], distance[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < k
            parts.append((row[kept] + at, point[kept], distance[kept]))
    return [np.concatenate(p) for p in zip(*parts)] if parts else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]


def _search(k: int):
    """Compare the queries of a cell with its points; keep the ``k`` nearest of each within its reach."""
    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({c: [] for c in ("query", "distance", "vec", "n", "hits")})
        x, y = np.stack(left["query"].to_numpy()), np.stack(right["vec"].to_numpy())
        order = np.lexsort(y.T[::-1])
        row, point, distance = _nearest_points(x, left["reach"].to_numpy(), y[order], k)
        chosen = right.iloc[order[point]]
        return pd.DataFrame({"query": left["query"].to_numpy()[row], "distance": distance, "vec": chosen["vec"].to_numpy(),
                             "n": chosen["n"].to_numpy(), "hits": chosen["hits"].to_numpy()})
    return search


def _search_cells(visits: DataFrame, placed: DataFrame, k: int) -> DataFrame:
    """``visits``: query, reach, cell. Cells with many queries are searched in several tasks."""
    parts = visits.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / TASK_QUERIES).alias("parts"))
    left = visits.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("query"), F.col("parts")))
    right = placed.join(F.broadcast(parts), "cell").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    left, right = left.select("cell", "part", "query", "reach"), right.select("cell", "part", "vec", "n", "hits")
    return left.groupBy("cell", "part").cogroup(right.groupBy("cell", "part")).applyInPandas(
        lambda a, b: _search(k)(a, b), FOUND)


def nearest(queries: DataFrame, points: DataFrame, k: int) -> DataFrame:
    """The nearest points of every distinct query vector, until they stand for ``k`` rows.

    ``queries`` has a column ``vec``; ``points`` has ``vec`` and, if wanted,
    ``hits`` (0 or 1). Vectors are arrays of finite numbers, all of one length.
    Equal points are one entry with their number ``n`` and the sum of ``hits``.

    Returns ``query`` and ``near``, an array of (distance, vec, n, hits) from the
    nearest on. Of points equally far as the last one, those that come first in
    the order of their vectors are taken. Rows with a null vector are left out;
    without points there are no rows.
    """
    checkpoint_root(points.sparkSession)
    hits = F.sum("hits") if "hits" in points.columns else F.lit(0)
    points = points.where("vec is not null").groupBy("vec").agg(F.count(F.lit(1)).alias("n"), hits.cast("long").alias("hits")).checkpoint()
    count = points.count()
    queries = queries.where("vec is not null").select(F.col("vec").alias("query")).distinct()
    if not count:
        return queries.limit(0).select("query", F.array(F.struct(*[F.lit(None).cast(t).alias(c) for c, t in (
            ("distance", "double"), ("vec", "array<double>"), ("n", "long"), ("hits", "long"))])).alias("near"))

    levels = min(MAX_CELLS.bit_length() - 1, (count // CELL_POINTS).bit_length())
    share = F.pmod(F.xxhash64("vec"), F.lit(1 << 30)) < int(min(1.0, SAMPLE_POINTS / count) * (1 << 30))
    sample = [r.vec for r in points.where(share).select("vec").toLocalIterator()] if levels else []
    dims = len(points.first().vec)
    placed = points.withColumn("cell", _placing(*_cuts(np.array(sample).reshape(-1, dims), levels), levels)("vec")).checkpoint()
    boxes = placed.groupBy("cell").agg(*[f(F.col("vec")[i]).alias(f"{name}{i}") for i in range(dims)
                                         for name, f in (("low", F.min), ("high", F.max))]).orderBy("cell").toPandas()
    cells = boxes["cell"].to_numpy()
    low, high = (boxes[[f"{name}{i}" for i in range(dims)]].to_numpy() for name in ("low", "high"))

    def visits(rows: DataFrame, further: bool) -> DataFrame:
        return rows.select("query", "reach", F.explode(_near_cells(cells, low, high, further)("query", "reach")).alias("cell"))

    first = _search_cells(visits(queries.withColumn("reach", F.lit(float("inf"))), False), placed, k).checkpoint()
    reach = first.groupBy("query").agg(_until(k).alias("near")).select("query", F.when(
        F.aggregate("near", F.lit(0).cast("long"), lambda a, b: a + b["n"]) >= k, F.element_at("near", -1)["distance"])
        .otherwise(float("inf")).alias("reach"))
    more = _search_cells(visits(reach, True), placed, k)
    return first.unionByName(more).groupBy("query").agg(_until(k).alias("near"))


def _until(k: int):
    """The nearest entries of a group, as many as it takes for ``k`` rows."""
    ordered = F.sort_array(F.collect_list(F.struct("distance", "vec", "n", "hits")))
    start = F.struct(F.lit(0).cast("long").alias("rows"), F.lit(0).alias("kept"))
    kept = F.aggregate(ordered, start, lambda a, b: F.struct(
        (a["rows"] + b["n"]).alias("rows"), (a["kept"] + (a["rows"] < k).cast("int")).alias("kept")))["kept"]
    return F.slice(ordered, 1, kept)
