"""Billing helpers on small frames: graduated prices, rows left, roll-up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from leadspark.operators import ledger as L

TIERS = [("PAYASYOUGO", None, 1, 3000, Decimal("0.1000")), ("PAYASYOUGO", None, 3101, 9000, Decimal("0.0800")),
         ("PAYASYOUGO", None, 9101, None, Decimal("0.0500")), ("STARTER", 2500, 1, None, Decimal("0.0900"))]
TIER_SCHEMA = "plan string, monthly_rows long, lo long, hi long, cost_per_row decimal(8,4)"


def price(spark, n, plan="PAYASYOUGO"):
    t = L.plan_tiers(spark.createDataFrame(TIERS, TIER_SCHEMA))
    df = spark.createDataFrame([(plan, n)], "plan string, n long").join(t, "plan")
    return df.select(L.tier_amount("n", "tiers")).first()[0]


def test_small_file_first_tier_unrounded(spark):
    assert price(spark, 100) == Decimal("10.0000")
    assert price(spark, 999) == Decimal("99.9000")
    assert price(spark, 0) == Decimal("0.0000")


def test_large_file_matching_tier_rounded(spark):
    assert price(spark, 1005) == Decimal("101.0000")  # 100.5 rounds half up
    assert price(spark, 5000) == Decimal("400.0000")
    assert price(spark, 3050) == Decimal("305.0000")  # gap: lower tier
    assert price(spark, 20000) == Decimal("1000.0000")


def accounts(spark):
    # Made-up accounts: pay-as-you-go with credits, a paused plan, a parent and child.
    rows = [("a@x", None, 50, None, ("PAYASYOUGO", "active")), ("b@x", None, 10, None, ("STARTER", "paused")),
            ("c@x", "d@x", 0, None, ("STARTER", "active")), ("d@x", None, None, None, ("STARTER", "active"))]
    return spark.createDataFrame(
        [(e, p, c, cr, {"plan": pl, "stripe_subscription_status": st}) for e, p, c, cr, (pl, st) in rows],
        "email string, parent_email string, row_credits long, custom_rows_per_month long, "
        "pricing_plan struct<plan:string,stripe_subscription_status:string>")


def uploads(spark):
    t = dt.datetime(2025, 6, 10)
    rows = [("u1", "c@x", "1,000", 7, t), ("u1", "c@x", "1,000", 7, t), ("u2", "d@x", "500", 7, t),
            ("u3", "d@x", "NaN", 7, t), ("u4", "zz@x", "70", 7, t), ("u5", "a@x", "40", 2, t)]
    return spark.createDataFrame(rows, "file_id string, email string, record_count string, status int, "
                                       "completion_date timestamp")


def test_rows_left(spark):
    t = spark.createDataFrame(TIERS, TIER_SCHEMA)
    got = {r.email: (r.plan, r.used, r.allowed) for r in L.rows_left(accounts(spark), uploads(spark), t).collect()}
    assert got == {"a@x": ("PAYASYOUGO", 0, 50), "b@x": ("STARTER", 0, 10), "c@x": ("STARTER", 1000, 1500),
                   "d@x": ("STARTER", 500, 2000)}


def test_account_rollup_counts_each_account_once(spark):
    r = L.account_rollup(accounts(spark), uploads(spark), "2025-06-01", "2025-07-01").collect()
    total = [x.used for x in r if x.level == "total"]
    groups = {x.group_email: x.used for x in r if x.level == "group"}
    assert total == [1500]
    assert groups == {"a@x": 0, "b@x": 0, "d@x": 1500}
    assert sum(x.used for x in r if x.level == "child") == 1500
