"""Look-alike jobs give every file its own output."""

from __future__ import annotations

import os

import numpy as np
import pytest
from leadspark.operators import similarity as SIM
from leadspark.plans import extra_jobs, geo_jobs
from leadspark.sources.tables import Tables


@pytest.fixture(scope="module")
def leads(spark, data_root):
    rows, _ = SIM.file_vectors(Tables(spark, os.path.join(data_root, "sf0.001")).leads)
    return rows.select("file_id", "line_no", "vec", "inquiry").filter("vec is not null").toPandas()


def test_outliers_by_file(spark, data_root, leads):
    got = geo_jobs.outlier_flag(spark, os.path.join(data_root, "sf0.001")).toPandas()
    assert len(got) == len(leads) and leads.file_id.nunique() > 1
    for file_id, rows in leads.groupby("file_id"):
        train = np.stack(rows[rows.inquiry == 1].vec)
        away = lambda v: np.sqrt(((v - train.mean(axis=0)) ** 2).sum(axis=1))
        mine = got[got.file_id == file_id]
        assert np.allclose(np.sort(mine.distance), np.sort(away(np.stack(rows.vec))))
        assert (mine.is_outlier.to_numpy(bool) == (mine.distance > np.quantile(away(train), 0.95) + 1e-12)).all()


def test_controls_by_file(spark, data_root, leads):
    got = extra_jobs.noise_controls(spark, os.path.join(data_root, "sf0.001")).toPandas()
    assert len(got) == 2 * len(leads)
    for file_id, rows in leads.groupby("file_id"):
        q1, q3 = np.quantile(np.stack(rows.vec), [0.25, 0.75], axis=0)
        made = np.stack(got[(got.file_id == file_id) & got.is_generated].vec)
        assert len(made) == len(rows)
        assert (made >= q1 - 3 * (q3 - q1) - 1e-9).all() and (made <= q3 + 3 * (q3 - q1) + 1e-9).all()


def test_scores_by_file(spark, data_root, leads):
    got = extra_jobs.lookalike_sort(spark, os.path.join(data_root, "sf0.001")).toPandas()
    assert len(got) == len(leads)
    assert np.allclose(got.groupby("file_id").score.median(), 100)
    assert np.allclose(got.groupby("file_id").score.agg(np.ptp), 500)
    assert (got.groupby("file_id").measure.nunique() == 1).all()
