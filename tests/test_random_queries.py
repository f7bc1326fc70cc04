"""Queries whose row choice is random: counts, memberships and
repeatability are fixed; plus the response model's acceptance bar."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from leadspark.functions.text import zip5
from leadspark.plans import extra_jobs, geo_jobs, ml_jobs, model_jobs
from leadspark.sources.tables import Tables


def test_stratified_split_counts_and_repeatability(spark, sf001):
    a = model_jobs.stratified_split(spark, sf001, seed=3)
    n = {r.label: r["count"] for r in a.groupBy("label").count().collect()}
    tr = {r.label: r["count"] for r in a.filter("split = 'train'").groupBy("label").count().collect()}
    assert all(tr[k] == math.floor(0.8 * n[k]) for k in n)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, model_jobs.stratified_split(spark, sf001, seed=3).collect()))
    lab = Tables(spark, sf001).leads.filter(F.col("inquiry").isNotNull()).count()
    assert a.count() == lab


def test_class_balance_counts(spark, sf001):
    b = model_jobs.class_balance(spark, sf001, seed=5)
    leads = Tables(spark, sf001).leads.filter(F.col("inquiry").isNotNull())
    pos = leads.filter("inquiry = 1").count()
    neg = leads.count() - pos
    got = {r.label: r["count"] for r in b.groupBy("label").count().collect()}
    assert got == {1: pos, 0: min(pos, neg)}


def test_weighted_sample_count_and_eligibility(spark, sf001):
    s = model_jobs.weighted_sample(spark, sf001, n=500, seed=9)
    leads = Tables(spark, sf001).leads.withColumn("z", zip5("property_zip_code"))
    eligible = leads.filter(F.col("z").isNotNull())
    assert s.count() == min(500, eligible.count())
    assert s.join(eligible.select("file_id", "line_no", F.col("z").alias("zip")),
                  ["file_id", "line_no", "zip"], "left_anti").count() == 0
    assert sorted(map(tuple, s.collect())) == sorted(map(tuple, model_jobs.weighted_sample(spark, sf001, 500, 9).collect()))


def test_places_to_zips_counts_and_membership(spark, sf001):
    got = geo_jobs.places_to_zips(spark, sf001, seed=2)
    t = Tables(spark, sf001)
    dim = {(r.place, r.kind): set(r.zips) for r in geo_jobs.place_dimension(spark, sf001).collect()}
    orders = {r.order_id: r.place_list for r in t.lead_orders.collect()}
    rows = got.collect()
    per_order = {}
    for r in rows:
        kind = "county" if len(r.place) > 4 and r.place[-4:-2] == ", " else "state"
        assert r.zip in dim[(r.place, kind)]
        per_order.setdefault(r.order_id, []).append(r)
    for oid, places in orders.items():
        if not places:
            assert oid not in per_order
            continue
        cap = 10 if len(places) > 2 else 20
        avail = {p: len(dim.get((p, "county" if p[-4:-2] == ", " else "state"), ())) for p in set(places)}
        total = sum(min(cap, n) for n in avail.values())
        assert len(per_order.get(oid, [])) == (30 if total > 40 else total)


def test_response_model_meets_bar(spark, sf001):
    p = ml_jobs.train_response_model(spark, sf001)
    lab = Tables(spark, sf001).leads.filter(F.col("inquiry").isNotNull()) \
        .select("file_id", "line_no", (F.col("inquiry") == 1).cast("double").alias("label")).dropDuplicates()
    j = p.join(lab, ["file_id", "line_no"])
    auc = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="label", numBins=0).evaluate(j)
    mean_p, rate = j.agg(F.avg("p"), F.avg("label")).first()
    assert auc >= 0.62 and abs(mean_p - rate) <= 0.05
    m = extra_jobs.response_model_metrics(spark, sf001).first()
    assert abs(m.auc - auc) < 0.02
