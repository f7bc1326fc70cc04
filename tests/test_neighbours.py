"""Nearest neighbours against a comparison with all points."""

import numpy as np
import pytest

from leadspark.operators import neighbours as nb


@pytest.mark.parametrize("cell_points,task_queries", [(10_000, 50_000), (20, 7), (3, 50_000)])
def test_equals_brute_force(spark, monkeypatch, cell_points, task_queries):
    monkeypatch.setattr(nb, "CELL_POINTS", cell_points)
    monkeypatch.setattr(nb, "TASK_QUERIES", task_queries)
    rng = np.random.default_rng(cell_points)
    points = np.concatenate([rng.normal(size=(300, 3)), rng.integers(0, 3, (300, 3)), np.zeros((40, 3))]).astype(float)
    hits = rng.integers(0, 2, len(points))
    queries = np.concatenate([points[::9], rng.normal(size=(60, 3)) * 4, [[1e6, 0, 0]]])
    df = nb.nearest(spark.createDataFrame([(q.tolist(),) for q in queries] + [(None,)], "vec array<double>"),
                    spark.createDataFrame([(p.tolist(), int(h)) for p, h in zip(points, hits)] + [(None, 1)], "vec array<double>, hits long"), 5)
    found = {tuple(r.query): r.near for r in df.collect()}
    assert len(found) == len({tuple(q) for q in queries})
    for q in queries:
        distance = np.sqrt(((points - q) ** 2).sum(1))
        near = found[tuple(q)]
        assert np.allclose(np.repeat([x.distance for x in near], [x.n for x in near])[:5], np.sort(distance)[:5])
        assert sum(x.n for x in near[:-1]) < 5 <= sum(x.n for x in near)
        for x in near:
            same = (points == np.array(x.vec)).all(1)
            assert (x.n, x.hits) == (same.sum(), hits[same].sum())


def test_few_and_no_points(spark):
    queries = spark.createDataFrame([([0.0],), ([5.0],)], "vec array<double>")
    one = nb.nearest(queries, spark.createDataFrame([([1.0],)], "vec array<double>"), 5).collect()
    assert {r.query[0]: [x.distance for x in r.near] for r in one} == {0.0: [1.0], 5.0: [4.0]}
    assert nb.nearest(queries, spark.createDataFrame([], "vec array<double>"), 5).count() == 0


def test_a_query_meets_few_points_of_a_cell(monkeypatch):
    rng = np.random.default_rng(3)
    points = np.concatenate([rng.normal(size=(30_000, 4)), rng.integers(0, 9, (10_000, 4))])
    points = np.unique(points, axis=0)
    queries, compared = points[::400], []
    measure = nb._distance
    monkeypatch.setattr(nb, "_distance", lambda x, y: compared.append(np.prod(np.broadcast_shapes(x.shape, y.shape)[:-1])) or measure(x, y))
    row, point, distance = nb._nearest_points(queries, np.full(len(queries), np.inf), points, 5)
    assert sum(compared) < len(queries) * len(points) / 10
    for i, q in enumerate(queries):
        every = measure(q[None], points)
        best = np.lexsort((np.arange(len(points)), every))[:5]
        assert (point[row == i] == best).all() and (distance[row == i] == every[best]).all()
