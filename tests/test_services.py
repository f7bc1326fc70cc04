"""Service answers in odd shapes, and uploads stored for CRM contacts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from leadspark.operators import drift as D
from leadspark.operators import services as S
from leadspark.plans import service_jobs


def test_building_answers_in_odd_shapes(spark):
    # Made-up answers: the second analysis is the default one.
    full = {"solarPotential": {"maxArrayPanelsCount": 9, "roofSegmentStats": [{}, {}], "financialAnalyses": [
        {"defaultBill": False, "financialDetails": {"solarPercentage": 1}},
        {"defaultBill": True, "financialDetails": {"solarPercentage": 50, "federalIncentive": {"units": "12"}}},
        {"defaultBill": True, "financialDetails": {"solarPercentage": 2}}]}}
    answers = [json.dumps(full), json.dumps(full)[:-9], None, "[1]", "{}", "", '"text"']
    day = dt.datetime(2025, 1, 1)
    rows = [("building", day, float(i), 1.0, a) for i, a in enumerate(answers)]
    rows += [("building", day - dt.timedelta(1), 4.0, 1.0, answers[0]), ("email", day, 50.0, 1.0, "{}")]
    services = spark.createDataFrame(rows, "source string, fetched_at timestamp, latitude double, longitude double, "
                                           "api_response string")
    places = [(float(i), 1.0) for i in range(7)] + [(50.0, 1.0), (None, 1.0)]
    leads = spark.createDataFrame([("f", i, *p) for i, p in enumerate(places)],
                                  "file_id string, line_no long, property_latitude double, property_longitude double")
    got = {r.line_no: r for r in S.building_insights_append(leads, services).collect()}
    assert [got[i].insights_error for i in range(9)] == [
        None, "bad answer", "bad answer", "bad answer", None, "bad answer", "bad answer", "not found", "no coordinates"]
    assert got[0][3:] == (9, None, 2, None, 12, 50.0, None)
    assert got[4][3:] == (None, None, 0, None, None, None, None)
    assert all(got[i][3:] == (None,) * 7 for i in (1, 2, 3, 5, 6, 7, 8))


def test_one_upload_per_account_and_platform(spark, sf0001):
    out = tempfile.mkdtemp(prefix="crm-")
    rows = service_jobs.crm_contact_enrichment(spark, sf0001, out)
    stored, = os.listdir(out)
    folders = [name for name in os.listdir(os.path.join(out, stored)) if name.startswith("upload_key=")]
    assert len(folders) == rows.select("email", "platform").distinct().count() > 1


def test_drift_of_equal_shifted_and_missing_values(spark):
    rows = [("t", i, 1, float(i % 100)) for i in range(400)]
    rows += [("same", i, None, float(i % 100)) for i in range(200)]
    rows += [("far", i, None, 1000.0 + i) for i in range(50)] + [("half", i, None, 49.5) for i in range(50)]
    rows += [("none", 0, None, None), ("none", 1, None, float("nan"))]
    leads = spark.createDataFrame(rows, "file_id string, line_no long, inquiry int, price double")
    got = {r.file_id: (r.rows, r.n, r.ks and round(r.ks, 9), r.drifted) for r in D.feature_drift(leads, ["price"]).collect()}
    assert got == {"same": (200, 200, 0.0, False), "far": (50, 50, 1.0, True), "half": (50, 50, 0.5, True),
                   "none": (2, 0, None, None)}
    unlabelled = D.feature_drift(leads.filter("inquiry is null"), ["price"]).collect()
    assert len(unlabelled) == 4 and all(r.ks is None and r.drifted is None for r in unlabelled)
