"""Statistics, Bayesian posteriors, recalibration and similarity checked
against direct Python / numpy computations on small frames with nulls."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from leadspark.functions.distributions import chi2_sf_value
from leadspark.operators import bayes as B
from leadspark.operators import calibration as C
from leadspark.operators import similarity as SIM
from leadspark.operators import stats as ST


def test_chi2_tail_closed_forms():
    assert abs(chi2_sf_value(0.457, 4) - math.exp(-0.2285) * (1 + 0.2285)) < 1e-9
    assert abs(chi2_sf_value(3.0, 2) - math.exp(-1.5)) < 1e-12
    assert abs(chi2_sf_value(2.0, 1) - math.erfc(1.0)) < 1e-9
    assert chi2_sf_value(0.0, 0) == 1.0


def labelled_frame(spark, n=400, seed=5):
    rng = np.random.default_rng(seed)
    a = rng.choice(["x", "y", "z", None], n)
    b = rng.choice(["p", "q", None], n)
    lab = (rng.random(n) < np.where(a == "x", 0.6, 0.3)).astype(int)
    return spark.createDataFrame([(str(i), i, a[i], b[i], int(lab[i])) for i in range(n)],
                                 "file_id string, line_no long, a string, b string, label int")


def test_chi_square_and_mi_match_direct(spark):
    df = labelled_frame(spark)
    got = {r.feature: r for r in ST.chi_square(df, ["a", "b"]).collect()}
    mi = {r.feature: r.mi for r in ST.mutual_information(df, ["a", "b"]).collect()}
    pdf = df.toPandas()
    for f in ["a", "b"]:
        t = pd.crosstab(pdf[f].dropna(), pdf.loc[pdf[f].notna(), "label"]).to_numpy().astype(float)
        e = t.sum(1, keepdims=True) * t.sum(0, keepdims=True) / t.sum()
        dof = (t.shape[0] - 1) * (t.shape[1] - 1)
        d = np.abs(t - e)
        if dof == 1:
            d = np.maximum(0, d - 0.5)
        assert abs(got[f].chi2 - (d * d / e).sum()) < 1e-9
        assert got[f].dof == dof
        p = t / t.sum()
        px, py = p.sum(1, keepdims=True), p.sum(0, keepdims=True)
        nz = p > 0
        assert abs(mi[f] - (p[nz] * np.log(p[nz] / (px @ py)[nz])).sum()) < 1e-9


def test_posterior_backoff_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    feats = ["f1", "f2", "f3"]

    def rows(n, lab):
        return [(f"t{lab}", i, *[rng.choice(["a", "b", None]) for _ in feats], int(rng.integers(0, 2)) if lab else None)
                for i in range(n)]

    train = spark.createDataFrame(rows(60, True), "file_id string, line_no long, f1 string, f2 string, f3 string, label int")
    test = spark.createDataFrame(rows(40, False), "file_id string, line_no long, f1 string, f2 string, f3 string, label int")
    got = {r.line_no: (r.posterior, r.features_used) for r in B.posterior_backoff(test, train, feats).collect()}
    tr = train.toPandas()
    for r in test.toPandas().itertuples():
        for k in range(3, -1, -1):
            m = tr
            for f in feats[:k]:
                v = getattr(r, f)
                m = m[m[f] == v] if v is not None else m.iloc[0:0]
            if len(m) or k == 0:
                assert got[r.line_no] == (round(100 * m.label.sum() / len(m), 2), k)
                break
    best = {r.line_no: (r.posterior, r.features) for r in B.posterior_best_subset(test, train, feats).collect()}
    for r in test.toPandas().itertuples():
        cands = []
        for size in range(1, 4):
            for s in itertools.combinations(range(3), size):
                m = tr
                ok = True
                for i in s:
                    v = getattr(r, feats[i])
                    if v is None:
                        ok = False
                        break
                    m = m[m[feats[i]] == v]
                if ok and len(m):
                    cands.append((-round(100 * m.label.sum() / len(m), 2), size, list(s)))
        if cands:
            c = min(cands)
            assert best[r.line_no] == (-c[0], [feats[i] for i in c[2]])
        else:
            assert best[r.line_no] == (round(100 * tr.label.sum() / len(tr), 2), [])


def test_recalibration_reaches_the_band_in_order(spark):
    rng = np.random.default_rng(2)
    rows = [(f, i, int(v)) for f, center in [("high", 119), ("low", 81), ("fine", 100)]
            for i, v in enumerate(rng.normal(center, 15, 200))]
    rows += [("stuck", i, 50) for i in range(9)] + [("stuck", 9, None)]
    df = spark.createDataFrame(rows, "file_id string, line_no long, score int")
    out = C.recalibrate(df).toPandas()
    assert len(out) == len(rows)
    for f, part in out.groupby("file_id"):
        before, after = (part.score > 100).mean(), (part.recalibrated > 100).mean()
        assert part["shift"].nunique() == 1
        assert part.in_band.all() == (f != "stuck")
        if f == "stuck":
            assert (part["shift"] == 0).all()
            continue
        assert 0.30 <= after <= 0.75
        assert (f == "fine") == (0.30 <= before <= 0.75) == (part["shift"].iloc[0] == 0)
        smaller = [s for s in range(-60, 60) if abs(s) < abs(part["shift"].iloc[0]) - 1]
        assert not any(0.30 <= (part.score + s > 100).mean() <= 0.75 for s in smaller)


def test_similarity_stats_match_numpy(spark):
    rng = np.random.default_rng(4)
    test = [("t", i, [float(x) for x in rng.normal(1, 1, 3)]) for i in range(37)] + [("t", 99, [0.0, 0.0, 0.0])]
    train = [("r", i, [float(x) for x in rng.normal(1, 1, 3)]) for i in range(23)]
    schema = "file_id string, line_no long, vec array<double>"
    got = SIM.similarity_stats(spark.createDataFrame(test, schema), spark.createDataFrame(train, schema),
                               chunk_rows=5, block_rows=7).collect()
    R = np.array([t[2] for t in train])
    by = {r.line_no: r for r in got}
    for _, i, v in test:
        v = np.array(v)
        euc = np.sqrt(((R - v) ** 2).sum(1))
        man = np.abs(R - v).sum(1)
        r = by[i]
        assert abs(r.euc_min - euc.min()) < 1e-9 and abs(r.euc_avg - euc.mean()) < 1e-9
        assert abs(r.man_max - man.max()) < 1e-9
        if np.linalg.norm(v) > 0:
            cos = R @ v / (np.linalg.norm(R, axis=1) * np.linalg.norm(v))
            assert abs(r.cos_avg - cos.mean()) < 1e-9 and abs(r.cos_min - cos.min()) < 1e-9
        else:
            assert r.cos_avg is None
