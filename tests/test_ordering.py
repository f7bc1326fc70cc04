"""Skew-safe positions, running sums and exact quantiles against plain
windows and numpy on data with one very hot group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadspark.operators.ordering import number_rows
from leadspark.operators.stats import exact_quantiles


def skewed(spark, n=3000):
    rng = np.random.default_rng(3)
    rows = [("hot" if i % 3 else f"g{i % 17}", int(rng.integers(0, 50)), i, int(rng.integers(-5, 20)))
            for i in range(n)]
    return spark.createDataFrame(rows, "g string, o int, id long, v long").repartition(7)


def test_number_rows_matches_row_number(spark):
    df = skewed(spark)
    got = number_rows(df, ["g"], ["o", "id"], name="pos", running={"cum": "v"})
    w = Window.partitionBy("g").orderBy("o", "id")
    want = df.withColumn("pos", F.row_number().over(w)) \
        .withColumn("cum", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    key = ["g", "id", "pos", "cum"]
    assert sorted(map(tuple, got.select(*key).collect())) == sorted(map(tuple, want.select(*key).collect()))


def test_number_rows_without_groups(spark):
    df = skewed(spark, 500)
    got = number_rows(df, [], ["o", "id"], name="pos").select("id", "pos").collect()
    order = sorted(df.select("o", "id").collect(), key=lambda r: (r.o, r.id))
    assert {r.id: r.pos for r in got} == {r.id: i + 1 for i, r in enumerate(order)}


def test_exact_quantiles_match_numpy(spark):
    df = skewed(spark, 999)
    got = exact_quantiles(df, "v", [0.25, 0.5, 0.75], by=["g"]).collect()
    pdf = df.toPandas()
    for r in got:
        vals = pdf[pdf.g == r.g].v.to_numpy()
        for i, p in enumerate([0.25, 0.5, 0.75]):
            assert abs(r[f"q{i}"] - np.percentile(vals, p * 100)) < 1e-9
    g = exact_quantiles(df, "v", [0.5]).first()
    assert abs(g.q0 - np.percentile(pdf.v.to_numpy(), 50)) < 1e-9
