"""Account jobs and lead groups against hand-made or directly computed results."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import numpy as np
from leadspark.operators import ledger as L
from leadspark.operators import mapping as MP
from leadspark.operators import rules as R
from leadspark.plans import extra_jobs
from leadspark.sources.tables import Tables


def test_roi_funnel_counts_whole_people(spark):
    accounts = spark.createDataFrame([("a", 1000, 5), ("b", None, 77), ("c", None, None)],
                                     "email string, custom_rows_per_month long, row_credits long")
    got = {r.email: r for r in L.roi_funnel(accounts).collect()}
    assert got["a"][1:6] == (1000, 100, 30, 6, 60000)
    assert got["a"][6:] == (135, 50, 12, 120000)  # 13.5 %, 37.5 % and 24 %
    assert got["b"][1:6] == (77, 7, 2, 0, 0) and set(got["c"][1:]) == {0}


def test_credits_are_used_in_order_and_only_once(spark):
    day = dt.datetime
    files = [("f1", "60", day(2025, 1, 2)), ("f2", "60", day(2025, 1, 3)), ("f3", "40", day(2025, 1, 9)),
             ("f4", "60", day(2025, 2, 1)), ("f5", "70", day(2025, 2, 2)), ("f3", "40", day(2025, 1, 9))]
    uploads = spark.createDataFrame([(f, "a", n, 7, at, "upload") for f, n, at in files],
                                    "file_id string, email string, record_count string, status int, "
                                    "completion_date timestamp, source string")
    accounts = spark.createDataFrame([("a", ("START",), 50, None)], "email string, pricing_plan struct<plan: string>, "
                                                                    "row_credits long, custom_rows_per_month long")
    tiers = spark.createDataFrame([("START", 100, 1, None, 0.5)],
                                  "plan string, monthly_rows long, lo long, hi long, cost_per_row double")
    got = {r.file_id: r for r in L.deduct_credits(uploads, accounts, tiers).collect()}
    left, month, used = 50, None, 0
    for name, rows, at in files[:5]:
        used, month = (0 if at.month != month else used), at.month
        over = max(0, int(rows) - max(0, 100 - used))
        paid = min(left, over)
        r = got[name]
        assert (r.remaining_before, r.overrun, r.from_credits, r.billable, r.balance_after) == \
            (max(0, 100 - used), over, paid, over - paid, left - paid)
        assert float(r.amount or 0) == 0.5 * (over - paid)
        left, used = left - paid, used + int(rows)


def test_blended_score_weighs_its_parts(spark):
    rows = spark.createDataFrame([(10.0, 20.0, 30.0, False), (10.0, 20.0, 30.0, True), (None, 20.0, None, False)],
                                 "d double, f double, s double, in_apartment boolean")
    assert [r[0] for r in rows.select(R.blended_score("d", "f", "s")).collect()] == [16.0, 0.0, 8.0]


def test_headers_map_to_the_first_column_of_a_name(spark):
    lines = spark.createDataFrame([("f", 0, 'Owner First Name,SITUS_ZIP,"Situs Zip",favourite colour'), ("f", 1, "a,b,c,d")],
                                  "file_id string, line_no long, line string")
    profiles = spark.createDataFrame([], "file_id string, profile string")
    got = MP.map_upload_columns(lines, profiles).orderBy("position").collect()
    assert [(r.canonical, r.mapped) for r in got] == [
        ("owner_first_name", True), ("property_zip_code", True), (None, False), (None, False)]


def test_billing_run_is_stored_and_adds_up(spark, sf0001):
    out = tempfile.mkdtemp(prefix="billing-")
    got = extra_jobs.monthly_billing_run(spark, sf0001, out_dir=out).toPandas()
    t = Tables(spark, sf0001)
    invoices = L.postpaid_invoices(t.accounts, t.upload_files, t.price_tiers, 2025, 6).toPandas()
    repriced = L.reprice_failed_payments(t.payments, t.accounts, t.price_tiers).toPandas()
    assert len(got) == t.accounts.count() and got.email.is_unique
    total = lambda values: math.fsum(float(v) for v in values.dropna())
    assert math.isclose(total(got.invoice_amount), total(invoices.amount), abs_tol=1e-6)
    assert got.repriced_payments.sum() == repriced.email.isin(got.email).sum()
    stored, = os.listdir(out)
    assert "period=2025-06" in os.listdir(os.path.join(out, stored))
