"""Isolation trees find rare leads that lie near the centre of the others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from leadspark.operators import isolation as IS
from leadspark.operators import similarity as SIM


def test_outliers_between_two_groups(spark, monkeypatch):
    rng = np.random.default_rng(2)
    train = [("f", i, [float(x) for x in rng.normal(10 * (i % 2), 0.5, 3)]) for i in range(600)]
    planted = [("f", 1000 + i, [5.0 + 0.1 * i] * 3) for i in range(5)]
    usual = [("f", 2000 + i, [float(x) for x in rng.normal(10 * (i % 2), 0.5, 3)]) for i in range(200)]
    others = [("alone", 1, [1.0, 1.0, 1.0]), ("f", 3000, None)]
    schema = "file_id string, line_no long, vec array<double>"
    test = spark.createDataFrame(planted + usual + others, schema)
    same = [("same", i, [2.0, 2.0, 2.0]) for i in range(3)]
    train = spark.createDataFrame(train + same, schema)
    got = {(r.file_id, r.line_no): r for r in IS.isolation_outliers(test, train).collect()}
    assert len(got) == 206 and got["alone", 1].rarity is None and got["alone", 1].is_outlier is None
    assert all(got["f", n].is_outlier for _, n, _ in planted)
    assert sum(got["f", n].is_outlier for _, n, _ in usual) < 30
    centroid = {r.line_no: r.is_outlier for r in SIM.centroid_outliers(test, train).collect()}
    assert not any(centroid[n] for _, n, _ in planted)
    monkeypatch.setattr(IS, "ROWS_AT_ONCE", 50)  # scoring in parts changes nothing
    again = {(r.file_id, r.line_no): r for r in IS.isolation_outliers(test, train).collect()}
    assert again == got


def test_small_files_are_spread_over_tasks(spark):
    rng = np.random.default_rng(4)
    train = spark.createDataFrame([(f"f{i % 12}", i, [float(x) for x in rng.normal(0, 1, 3)]) for i in range(600)],
                                  "file_id string, line_no long, vec array<double>")
    trees = IS.isolation_trees(train).select("file_id", "tree", F.spark_partition_id().alias("task")).toPandas()
    assert len(trees) == 12 * IS.TREES and trees.task.nunique() > 1
    assert (trees.groupby("file_id").task.nunique() == 1).all()
