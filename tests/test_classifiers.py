"""Comparison of classifiers and made-up responders, checked on the table's own leads."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadspark.operators import classifiers as C
from leadspark.sources.tables import Tables


def test_all_models_beat_chance_on_the_same_rows(spark, data_root):
    leads = Tables(spark, f"{data_root}/sf0.1").leads
    rows = {r.model: r for r in C.compare_classifiers(leads).collect()}
    assert set(rows) == {"boosted_trees", "random_forest", "decision_tree", "nearest_neighbours", "naive_bayes"}
    labels = {r.y: r.n for r in leads.where("inquiry is not null").groupBy((F.col("inquiry") == 1).alias("y")).agg(F.count("*").alias("n")).collect()}
    for r in rows.values():
        assert (r.tp + r.fn, r.fp + r.tn) == (labels[True] // 4, labels[False] // 4)
        assert r.tp / (r.tp + r.fn) + r.tn / (r.fp + r.tn) >= 1.05, r
        assert r.weighted == pytest.approx((200 * r.tp / (r.tp + r.fn) + 100 * (r.tp + r.tn) / (r.tp + r.tn + r.fp + r.fn)) / 3)


def test_one_label_only(spark, sf0001):
    leads = Tables(spark, sf0001).leads.where("inquiry = 2")
    rows = C.compare_classifiers(leads).collect()
    assert len(rows) == 5 and all(r.recall is None and r.accuracy == 100 for r in rows)


def test_made_rows_lie_between_near_responders(spark, sf0001):
    features = list(C.BALANCE_FEATURES)
    leads = Tables(spark, sf0001).leads
    # Repeated rows, and responders made up to share one place.
    crowd = leads.where("inquiry = 1").limit(9).withColumns({f: F.lit(1.5) for f in features})
    leads = leads.unionByName(leads.limit(50)).unionByName(crowd.withColumn("line_no", F.col("line_no") + 1_000_000)).cache()
    full = leads.where("inquiry is not null").dropDuplicates().dropna(subset=features).toPandas()
    responders = full[full.inquiry == 1]
    made = C.oversample_responders(leads).toPandas()
    assert len(made) == len(full) - 2 * len(responders) > 0 and made.gap.between(0, 1).all()
    x = responders[features].to_numpy(float)
    scaled, at = x / x.std(0), {k: i for i, k in enumerate(zip(responders.file_id, responders.line_no))}
    assert len(at) == len(responders)
    for r in made.itertuples():
        base, near = at[r.base_file_id, r.base_line_no], at[r.near_file_id, r.near_line_no]
        distance = np.sqrt(((scaled - scaled[base]) ** 2).sum(1))
        assert base != near and distance[near] <= np.sort(np.delete(distance, base))[4] * (1 + 1e-9)
        assert np.allclose([getattr(r, f) for f in features], x[base] + r.gap * (x[near] - x[base]))
    assert C.oversample_responders(leads.where("inquiry = 1")).count() == 0
