"""Jobs on tables too large to broadcast: what crosses the network, and what is compared."""

from __future__ import annotations

import math
import os
import re
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from leadspark.operators import similarity as SIM
from leadspark.operators import textsim as TS
from leadspark.plans import extra_jobs, scoring_jobs
from leadspark.sources.tables import Tables

from tests.conftest import rows_of


@pytest.fixture
def large(spark):
    """Plans as for tables whose size forbids automatic broadcasts."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    yield lambda df: df._jdf.queryExecution().executedPlan().toString()
    spark.conf.set(setting, before)


def test_texts_are_shuffled_once(sf0001, spark, large):
    plan = large(TS.row_text_tfidf(Tables(spark, sf0001).leads))
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


def test_tasks_keep_texts_not_their_terms(sf0001, spark, large):
    """Sorting or grouping by term would hold several long rows for every text."""
    plan = large(TS.row_text_tfidf(Tables(spark, sf0001).leads))
    assert "Sort" not in plan and "Window" not in plan
    assert not re.search(r"HashAggregate\(keys=\[[^]]*text#\d+[^]]*term#", plan)


def test_weights_of_odd_texts(spark, monkeypatch):
    # Made-up leads: repeated words, a row that comes twice, one key with two texts, missing keys and texts.
    rows = [("f", 1, "Ann ann ANN Lee", "1 Oak St"), ("f", 2, "Lee", None), ("f", 2, "Lee", None), ("f", 3, "Bo Ray", "9 Élan Way"),
            ("f", 3, "Ray Bo", "9 Élan Way"), (None, None, "Lee Ray", "Oak"), (None, None, "Lee Ray", "Oak"), ("f", 4, None, None),
            ("f", 5, "", "- 7"), ("g", 1, None, "Oak Oak")]
    leads = spark.createDataFrame(rows, "file_id string, line_no long, name string, street string")
    docs = [(f, n, Counter(re.findall(r"\w{2,}", " ".join(x for x in text if x is not None).lower()))) for f, n, *text in rows]
    df = Counter(t for *_, terms in docs for t in terms)
    want = []
    for f, n, terms in docs:
        w = {t: tf * (math.log((1 + len(docs)) / (1 + df[t])) + 1) for t, tf in terms.items()}
        want += [(f, n, t, x / math.hypot(*w.values())) for t, x in w.items()]
    want = rows_of(spark.createDataFrame(want, "file_id string, line_no long, term string, weight double"))
    assert rows_of(TS.row_text_tfidf(leads, ["name", "street"])) == want
    monkeypatch.setattr(TS, "MAX_SENT_TERMS", 0)
    assert rows_of(TS.row_text_tfidf(leads, ["name", "street"])) == want


def test_scores_skip_unused_lookups(sf0001, spark, large):
    for job in (scoring_jobs.demographic_rules_score, scoring_jobs.real_estate_score):
        plan = large(job(spark, sf0001))
        assert "is_mailing_address" not in plan and plan.count("SortMergeJoin") <= 2


def test_roofing_leads_meet_each_lookup_once(sf0001, spark, large):
    """Three look-ups for the rules and one for the ages of a file."""
    assert large(scoring_jobs.roofing_qualification_flags(spark, sf0001)).count("SortMergeJoin") <= 4


def test_compared_block_needs_little_memory():
    rng = np.random.default_rng(5)
    test, train = rng.normal(size=(600, 3)), rng.normal(size=(4096, 3))
    test[0], train[7] = 0, 0
    sides = [pd.DataFrame({"vec": list(v)}) for v in (test, train)]
    tracemalloc.start()
    got = SIM._block_stats_fn(3, [])((), *sides)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 8_000_000
    diff = test[:, None] - train
    norms = np.linalg.norm(test, axis=1)[:, None] * np.linalg.norm(train, axis=1)
    cos = np.divide(test @ train.T, norms, out=np.full(norms.shape, np.nan), where=norms > 0)
    for name, m in (("euc", np.sqrt((diff ** 2).sum(2))), ("man", np.abs(diff).sum(2)), ("cos", cos)):
        assert (got[f"{name}_n"] == (~np.isnan(m)).sum(1)).all() and np.allclose(got[f"{name}_sum"], np.nansum(m, 1))
        rows = ~np.isnan(m).all(1)
        assert np.allclose(got[f"{name}_min"][rows], np.nanmin(m[rows], 1)) and np.allclose(got[f"{name}_max"][rows], np.nanmax(m[rows], 1))
        assert got[f"{name}_min"][~rows].isna().all()


def test_target_zips_come_from_few_candidates(spark, data_root, monkeypatch):
    base = os.path.join(data_root, "sf0.01")
    found = []
    choose = extra_jobs.hopeful_zips
    monkeypatch.setattr(extra_jobs, "hopeful_zips", lambda plain, top: found.append((plain, choose(plain, top))) or found[-1][1])
    quick = extra_jobs.build_lead_generation_model(spark, base).toPandas().set_index("file_id").target_zips
    plain, hopeful = found[0]
    assert hopeful.count() < plain.count() / 2
    monkeypatch.setattr(extra_jobs, "hopeful_zips", lambda plain, top: None)
    every = extra_jobs.build_lead_generation_model(spark, base).toPandas().set_index("file_id").target_zips
    assert {f: list(z) for f, z in quick.items()} == {f: list(z) for f, z in every.items()}
