"""Usage, credits and billing reports over the upload ledger and accounts.

Inputs are the ``upload_files`` ledger (one document per uploaded file;
copies of a document share its ``file_id``), ``accounts``, ``payments``,
``lead_orders``, ``price_tiers`` and ``industry_profiles``. Every report
pre-aggregates the ledger per account before joining it to accounts, so the
join input is one row per account no matter how many files an account has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.functions.dates import as_date, as_timestamp, month_window
from leadspark.functions.ledger import money, row_count
from leadspark.operators.common import bounded_broadcast, dec, norm_key
from leadspark.operators.ordering import number_rows

DELIVERED = 7
NEW_UPLOAD = 2
# Share of processed rows that would not need a mailer, and paper per row.
MAILER_FACTOR = "0.4099"
PAPER_FACTOR = "0.0598"
# Dollar value of one low-score row that is not mailed.
ROW_SAVING = "0.67"
# Below this many rows a file is priced at the first tier's rate, unrounded.
SMALL_FILE_ROWS = 1000
DEFAULT_PLAN = "PAYASYOUGO"


def distinct_uploads(uploads: DataFrame) -> DataFrame:
    """One row per ``file_id`` (ledger copies are identical) plus ``rows``."""
    return uploads.dropDuplicates(["file_id"]).withColumn("rows", row_count("record_count"))


def delivered_uploads(uploads: DataFrame, start=None, end=None) -> DataFrame:
    """Distinct delivered uploads, optionally completed in [start, end)."""
    d = uploads.filter(F.col("status") == DELIVERED)
    # Copies are identical: dates are filtered first, in the scan.
    if start is not None:
        d = d.filter(F.col("completion_date") >= as_timestamp(start))
    if end is not None:
        d = d.filter(F.col("completion_date") < as_timestamp(end))
    return distinct_uploads(d)


def used_rows(uploads: DataFrame, start=None, end=None, name: str = "used") -> DataFrame:
    """(email, used) summed over delivered uploads in the window."""
    return (delivered_uploads(uploads, start, end)
            .groupBy("email").agg(F.sum("rows").alias(name)))


def _zero(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


# ---------------------------------------------------------------- totals

def platform_totals(uploads: DataFrame) -> DataFrame:
    """Rows processed by the service, mailers saved and paper saved."""
    total = F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint")
    return (delivered_uploads(uploads)
            .agg(total.alias("total_rows"))
            .select("total_rows",
                    F.floor(F.col("total_rows") * dec(MAILER_FACTOR)).cast("bigint").alias("mailers_saved"),
                    F.floor(F.col("total_rows") * dec(PAPER_FACTOR)).cast("bigint").alias("paper_saved")))


def credits_used(uploads: DataFrame, start="2025-01-01", end="2025-02-01") -> DataFrame:
    """Files and rows per account delivered in the half-open window."""
    return (delivered_uploads(uploads, start, end)
            .groupBy("email")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("rows").cast("bigint").alias("rows")))


def usage_for_month(accounts: DataFrame, uploads: DataFrame, year: int = 2025, month: int = 6) -> DataFrame:
    """Every account with a plan and its delivered rows in the month (0 if idle)."""
    start, end = month_window(year, month)
    used = used_rows(uploads, start, end, "rows")
    acc = accounts.filter(F.col("pricing_plan.plan").isNotNull()) \
        .select("email", F.col("pricing_plan.plan").alias("plan"))
    return acc.join(used, "email", "left").select("email", "plan", _zero("rows"))


def leads_by_source(uploads: DataFrame) -> DataFrame:
    """Delivered files and rows per account and integration source."""
    src = F.lower(F.trim(F.col("source")))
    key = F.when(src.isNull() | (src == ""), F.lit("unknown")).otherwise(src)
    return (delivered_uploads(uploads).withColumn("source_key", key)
            .groupBy("email", "source_key")
            .agg(F.count(F.lit(1)).alias("files"), F.sum("rows").cast("bigint").alias("rows")))


def lifetime_totals(accounts: DataFrame, uploads: DataFrame, payments: DataFrame) -> DataFrame:
    """Lifetime delivered rows and money spent (non-failed payments)."""
    rows = used_rows(uploads, name="total_rows")
    spend = (payments.filter(~F.coalesce(F.col("error"), F.lit(False)))
             .withColumn("amt", money("invoice_amount"))
             .groupBy("email").agg(F.sum("amt").alias("total_spend")))
    return (accounts.select("email").join(rows, "email", "left").join(spend, "email", "left")
            .select("email", _zero("total_rows"),
                    F.coalesce(F.col("total_spend"), F.lit(0)).cast("decimal(18,2)").alias("total_spend")))


# ----------------------------------------------------------- hierarchies

def account_groups(accounts: DataFrame) -> DataFrame:
    """(email, group_email): the parent when it is another account, else self."""
    parents = accounts.select(F.col("email").alias("_p"))
    a = accounts.select("email", "parent_email")
    j = a.join(parents, (a["parent_email"] == parents["_p"]) & (a["parent_email"] != a["email"]), "left")
    return j.select("email", F.coalesce(F.col("_p"), F.col("email")).alias("group_email"))


def account_rollup(accounts: DataFrame, uploads: DataFrame,
                   start="2025-01-01", end="2025-02-01") -> DataFrame:
    """Usage per account, per group (parent) and in total, via ROLLUP.

    Every account is counted exactly once: in its own child row, in its
    group's subtotal and in the grand total.
    """
    used = used_rows(uploads, start, end)
    base = account_groups(accounts).join(used, "email", "left") \
        .withColumn("used", F.coalesce(F.col("used"), F.lit(0)))
    r = (base.rollup("group_email", "email")
         .agg(F.sum("used").cast("bigint").alias("used"), F.grouping_id().alias("_g")))
    level = F.when(F.col("_g") == 0, "child").when(F.col("_g") == 1, "group").otherwise("total")
    return r.select(level.alias("level"), "group_email", "email", "used")


def parent_report(accounts: DataFrame, uploads: DataFrame) -> DataFrame:
    """Totals over delivered files of each parent's child accounts."""
    kids = accounts.filter(F.col("parent_email").isNotNull() & (F.col("parent_email") != F.col("email"))) \
        .select(F.col("parent_email"), F.col("email").alias("child"))
    parents = accounts.select(F.col("email").alias("parent_email"))
    members = kids.join(parents, "parent_email", "left_semi")
    per_child = (delivered_uploads(uploads)
                 .groupBy("email")
                 .agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("rows"),
                      F.sum(F.coalesce(F.col("rows_below_100"), F.lit(0))).alias("below_100"))
                 .withColumnRenamed("email", "child"))
    agg = (members.join(per_child, "child", "left")
           .groupBy("parent_email")
           .agg(F.count(F.lit(1)).cast("int").alias("children"),
                F.coalesce(F.sum("files"), F.lit(0)).cast("bigint").alias("files"),
                F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum("below_100"), F.lit(0)).cast("bigint").alias("below_100")))
    return agg.withColumn("saving", (F.col("below_100") * dec(ROW_SAVING)).cast("double"))


def account_tree(accounts: DataFrame) -> DataFrame:
    """Each parent e-mail with the sorted distinct e-mails of its children."""
    return (accounts.filter(F.col("parent_email").isNotNull())
            .groupBy("parent_email")
            .agg(F.sort_array(F.collect_set("email")).alias("children")))


def referral_report(accounts: DataFrame, uploads: DataFrame) -> DataFrame:
    """Every referred account with its delivered rows (0 when none)."""
    used = used_rows(uploads, name="rows")
    return (accounts.filter(F.col("referrer").isNotNull()).select("referrer", "email")
            .join(used, "email", "left").select("referrer", "email", _zero("rows")))


def _with_profile(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    p = bounded_broadcast(profiles.select(norm_key("industry").alias("_ik"), *profiles.columns))
    return accounts.join(p, norm_key(accounts["industry_type"]) == p["_ik"], "left").drop("_ik")


def customer_insights(accounts: DataFrame, uploads: DataFrame, profiles: DataFrame) -> DataFrame:
    """Dashboard figures per account: rows, mailers and dollars saved,
    distinct models used and newly uploaded files."""
    d = distinct_uploads(uploads)
    per = (d.groupBy("email")
           .agg(F.sum(F.when(F.col("status") == DELIVERED, F.col("rows")).otherwise(0)).alias("rows"),
                F.countDistinct("model_name").alias("models"),
                F.count(F.when(F.col("status") == NEW_UPLOAD, 1)).alias("new_files")))
    p = bounded_broadcast(profiles.select(norm_key("industry").alias("_ik"), "savings_factor"))
    known = p.select(F.col("_ik").alias("_mk"))
    acc = accounts.select("email", norm_key("industry_type").alias("_it"))
    acc = acc.join(known, acc["_it"] == known["_mk"], "left") \
        .withColumn("_ik", F.coalesce(F.col("_mk"), F.lit("other")))
    acc = acc.join(p, "_ik", "left")
    factor = F.col("savings_factor")
    out = acc.select("email", factor.alias("factor")).join(per, "email", "left")
    mailers = F.floor(F.coalesce(F.col("rows"), F.lit(0)) * dec(MAILER_FACTOR)).cast("bigint")
    return (out.withColumn("mailers_saved", mailers)
            .select("email", _zero("rows"), "mailers_saved",
                    F.coalesce(F.floor(F.col("mailers_saved") * F.col("factor")), F.lit(0))
                    .cast("bigint").alias("dollars_saved"),
                    _zero("models"), _zero("new_files")))


def customer_profile(accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each account with its industry profile ('unknown' when unmatched)."""
    j = _with_profile(accounts, profiles)
    return j.select("email", F.coalesce(F.col("industry"), F.lit("unknown")).alias("industry"),
                    "threshold", "savings_factor", "skip_check",
                    F.col("pricing_plan.plan").alias("plan"),
                    F.coalesce(F.size("login_history"), F.lit(0)).cast("int").alias("logins"))


# ---------------------------------------------------------- plans, tiers

def plan_tiers(tiers: DataFrame) -> DataFrame:
    """One row per plan: ``tiers`` = array<struct<lo,hi,cost>> sorted by lo
    and the plan's monthly allowance. A small, size-checked broadcast side."""
    t = (tiers.groupBy(F.upper("plan").alias("plan"))
         .agg(F.array_sort(F.collect_list(F.struct(
             F.col("lo").cast("bigint").alias("lo"), F.col("hi").cast("bigint").alias("hi"),
             F.col("cost_per_row").cast("decimal(12,6)").alias("cost")))).alias("tiers"),
              F.max("monthly_rows").alias("monthly_rows")))
    return bounded_broadcast(t)


def custom_tiers(per_unit_price) -> Column:
    """Account-specific tiers from ``per_unit_price`` in the same layout."""
    arr = F.col(per_unit_price) if isinstance(per_unit_price, str) else per_unit_price
    t = F.transform(arr, lambda e: F.struct(
        F.element_at(e["range"], 1).cast("bigint").alias("lo"),
        F.try_element_at(e["range"], F.lit(2)).cast("bigint").alias("hi"),
        e["cost_per_row"].cast("decimal(12,6)").alias("cost")))
    return F.array_sort(t)


def tier_amount(n, tiers) -> Column:
    """Graduated price of ``n`` rows.

    Under 1000 rows: n times the first tier's cost, unrounded. Otherwise the
    tier with the largest ``lo`` not above n (this is the matching tier, or
    the lower neighbour when n falls in a gap between tiers), n times its
    cost rounded half up to a whole unit. Null when there are no tiers.
    """
    n = F.col(n) if isinstance(n, str) else n
    t = F.col(tiers) if isinstance(tiers, str) else tiers
    first = F.element_at(t, 1)["cost"]
    match = F.element_at(F.filter(t, lambda x: x["lo"] <= n), -1)["cost"]
    small = (n * first)
    big = F.round(n * match, 0)
    amt = (F.when(t.isNull() | (F.size(t) == 0), F.lit(None))
           .when(n == 0, F.lit(0))
           .when(n < SMALL_FILE_ROWS, small)
           .when(F.size(F.filter(t, lambda x: x["lo"] <= n)) > 0, big))
    return amt.cast("decimal(18,4)")


def resolve_plan(df: DataFrame, plan_col: str, known_plans: DataFrame, out: str) -> DataFrame:
    """``out`` = ``plan_col`` when it names a plan of ``known_plans`` (one
    column ``plan``), else the pay-as-you-go plan."""
    k = known_plans.select(F.col("plan").alias("_kp"))
    j = df.join(k, df[plan_col] == k["_kp"], "left")
    return j.withColumn(out, F.coalesce(F.col("_kp"), F.lit(DEFAULT_PLAN))).drop("_kp")


def tier_price(uploads: DataFrame, accounts: DataFrame, tiers: DataFrame) -> DataFrame:
    """Price of each delivered file under its owner's plan tiers."""
    pt = plan_tiers(tiers)
    acc = accounts.select("email", F.upper("pricing_plan.plan").alias("_plan"))
    d = delivered_uploads(uploads).select("file_id", "email", F.col("rows").alias("n"))
    j = resolve_plan(d.join(acc, "email", "left"), "_plan", pt.select("plan"), "plan")
    j = j.join(pt.select("plan", "tiers"), "plan", "left")
    return j.select("file_id", "email", "plan", "n", tier_amount("n", "tiers").alias("amount"))


def _month_of(as_of) -> tuple:
    d = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    return month_window(d.year, d.month)


def rows_left(accounts: DataFrame, uploads: DataFrame, tiers: DataFrame, as_of="2025-06-15") -> DataFrame:
    """Rows each account may still process in the month of ``as_of``."""
    start, end = _month_of(as_of)
    used = used_rows(uploads, start, end)
    pt = plan_tiers(tiers).select(F.col("plan").alias("plan"), "monthly_rows")
    a = accounts.select("email", F.upper("pricing_plan.plan").alias("plan"),
                        F.col("pricing_plan.stripe_subscription_status").alias("_st"),
                        F.coalesce(F.col("row_credits"), F.lit(0)).alias("_credits"),
                        "custom_rows_per_month")
    j = a.join(used, "email", "left").join(pt, "plan", "left") \
        .withColumn("used", F.coalesce(F.col("used"), F.lit(0)).cast("bigint"))
    credit_only = F.col("plan").isNull() | (F.col("plan") == DEFAULT_PLAN) | \
        F.coalesce(F.col("_st") == "paused", F.lit(False))
    limit = F.when(F.col("plan") == "CUSTOM", F.coalesce(F.col("custom_rows_per_month"), F.lit(0))) \
        .otherwise(F.coalesce(F.col("monthly_rows"), F.lit(0)))
    allowed = F.when(credit_only, F.col("_credits")).otherwise(limit - F.col("used") + F.col("_credits"))
    return j.select("email", "plan", "used", allowed.cast("bigint").alias("allowed"))


def cycle_credits(accounts: DataFrame, uploads: DataFrame, as_of="2025-06-15") -> DataFrame:
    """Rows used since the start of each account's current billing cycle.

    The cycle starts on the day of month of the subscription's period end
    (clamped to the last day in shorter months), on or before ``as_of``.
    """
    d = as_date(as_of)
    a = accounts.filter(F.col("pricing_plan.current_period_end").isNotNull()).select(
        "email", F.dayofmonth(F.timestamp_seconds("pricing_plan.current_period_end")).alias("anchor"))

    def on_month(first_day: Column) -> Column:
        last = F.dayofmonth(F.last_day(first_day))
        return F.make_date(F.year(first_day), F.month(first_day), F.least(F.col("anchor"), last))

    this_month = F.trunc(d, "month")
    cand = on_month(this_month)
    prev = on_month(F.add_months(this_month, -1))
    a = a.withColumn("cycle_start", F.when(cand <= d, cand).otherwise(prev))
    end = F.date_add(d, 1).cast("timestamp")
    # No cycle is longer than 31 days.
    recent = uploads.filter((F.col("completion_date") >= F.date_sub(d, 31).cast("timestamp")) & (F.col("completion_date") < end))
    # At most 32 days per account meet its cycle, however many files it has.
    ups = delivered_uploads(recent).groupBy("email", F.to_date("completion_date").alias("day")).agg(F.sum("rows").alias("rows"))
    j = a.join(ups, (a["email"] == ups["email"]) & (ups["day"] >= a["cycle_start"]), "left")
    return (j.groupBy(a["email"], a["cycle_start"])
            .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("used"))
            .select(F.col("email"), "cycle_start", "used"))


def rollover_credits(accounts: DataFrame, uploads: DataFrame, tiers: DataFrame,
                     as_of="2025-06-30", k: int = 2) -> DataFrame:
    """Month-end roll-over of unused allowance into credits, capped at k
    times the allowance."""
    start, end = _month_of(as_of)
    used = used_rows(uploads, start, end)
    pt = plan_tiers(tiers).select("plan", "monthly_rows")
    a = (accounts.filter(F.col("pricing_plan.stripe_subscription_status") == "active")
         .select("email", F.upper("pricing_plan.plan").alias("plan"),
                 F.coalesce(F.col("roll_over_credits"), F.lit(0)).alias("rolled"))
         .join(pt, "plan").filter(F.col("monthly_rows") > 0)
         .join(used, "email", "left"))
    remaining = F.greatest(F.lit(0), F.col("monthly_rows") - F.coalesce(F.col("used"), F.lit(0)))
    a = a.withColumn("remaining", remaining.cast("bigint"))
    added = F.greatest(F.lit(0), F.least(F.col("monthly_rows") * k - F.col("rolled"), F.col("remaining")))
    return a.select("email", "remaining", added.cast("bigint").alias("added"),
                    (F.col("rolled") + added).cast("bigint").alias("new_roll_over"))


def postpaid_invoices(accounts: DataFrame, uploads: DataFrame, tiers: DataFrame,
                      year: int = 2025, month: int = 6) -> DataFrame:
    """Month-end invoices of post-paid accounts: usage beyond credits priced
    by the plan's tiers (own tiers for CUSTOM accounts that have them)."""
    start, end = month_window(year, month)
    used = used_rows(uploads, start, end)
    pt = plan_tiers(tiers).select("plan", F.col("tiers").alias("_plan_tiers"))
    a = (accounts.select("email", F.upper("pricing_plan.plan").alias("plan"),
                         F.coalesce(F.col("row_credits"), F.lit(0)).alias("_credits"),
                         F.col("pricing_plan.auto_debit").alias("_debit"), "per_unit_price")
         .filter(F.col("plan").isNotNull() & (F.col("plan") != DEFAULT_PLAN))
         .join(used, "email", "left").join(pt, "plan", "left"))
    own = F.when((F.col("plan") == "CUSTOM") & (F.size("per_unit_price") > 0), custom_tiers("per_unit_price"))
    a = a.withColumn("_tiers", F.coalesce(own, F.col("_plan_tiers"))) \
        .withColumn("used", F.coalesce(F.col("used"), F.lit(0)).cast("bigint")) \
        .withColumn("billable", F.greatest(F.lit(0), F.col("used") - F.col("_credits")).cast("bigint"))
    has_tiers = F.col("_tiers").isNotNull() & (F.size("_tiers") > 0)
    return a.select("email", "plan", "used", "billable",
                    F.when(has_tiers, tier_amount("billable", "_tiers")).alias("amount"),
                    F.when(F.coalesce(F.col("_debit"), F.lit(False)), "debit").otherwise("invoice").alias("cohort"),
                    F.when(has_tiers, "ok").otherwise("error").alias("status"))


def lead_order_cost(orders: DataFrame, accounts: DataFrame, tiers: DataFrame) -> DataFrame:
    """Cost of each lead order after netting against the account's credits.

    Credits only decrease, so the balance before an order is
    max(0, credits - lead counts of earlier orders): a running sum per
    account, computed with the skew-safe ``number_rows``.
    """
    pt = plan_tiers(tiers).select(F.col("plan").alias("_plan"), "tiers")
    acc = accounts.select("email", F.coalesce(F.col("row_credits"), F.lit(0)).alias("_credits"),
                          F.upper("pricing_plan.plan").alias("_plan"))
    o = orders.filter(F.col("lead_count").isNotNull()).select("order_id", "email", "lead_count", "created_at")
    o = number_rows(o, ["email"], ["created_at", "order_id"], name="_pos", running={"_cum": "lead_count"})
    j = o.join(acc, "email", "left")
    j = resolve_plan(j, "_plan", pt.select(F.col("_plan").alias("plan")), "_plan2")
    j = j.join(pt.withColumnRenamed("_plan", "_plan2"), "_plan2", "left")
    credits = F.coalesce(F.col("_credits"), F.lit(0))
    before = F.greatest(F.lit(0), credits - (F.col("_cum") - F.col("lead_count")))
    from_credits = F.least(before, F.col("lead_count"))
    j = j.withColumn("from_credits", from_credits.cast("bigint")) \
        .withColumn("billable", (F.col("lead_count") - F.col("from_credits")).cast("bigint")) \
        .withColumn("balance_after", (before - F.col("from_credits")).cast("bigint"))
    return j.select("order_id", "email", "from_credits", "billable",
                    tier_amount("billable", "tiers").alias("amount"), "balance_after")


def reprice_failed_payments(payments: DataFrame, accounts: DataFrame, tiers: DataFrame) -> DataFrame:
    """Amounts for failed or unpriced payments from their row counts."""
    pt = plan_tiers(tiers).select(F.col("plan"), "tiers")
    acc = accounts.select("email", F.coalesce(F.col("row_credits"), F.lit(0)).alias("_credits"),
                          F.upper("pricing_plan.plan").alias("_acc_plan"))
    p = payments.filter(F.coalesce(F.col("error"), F.lit(False)) | money("invoice_amount").isNull()) \
        .filter(F.col("meta_data.rows").isNotNull()) \
        .select("payment_id", "email", F.col("meta_data.rows").alias("rows"),
                F.upper("meta_data.plan").alias("_meta_plan"))
    j = p.join(acc, "email", "left")
    j = j.withColumn("plan", F.coalesce(F.col("_meta_plan"), F.col("_acc_plan"), F.lit(DEFAULT_PLAN))) \
        .withColumn("billable", F.greatest(F.lit(0), F.col("rows") - F.coalesce(F.col("_credits"), F.lit(0)))
                    .cast("bigint"))
    j = j.join(pt, "plan", "left")
    return j.select("payment_id", "email", F.col("rows").cast("bigint"), "billable", "plan",
                    tier_amount("billable", "tiers").alias("amount"))


# ------------------------------------------------------ account signals

def dormant_accounts(accounts: DataFrame, as_of="2025-06-15 00:00:00") -> DataFrame:
    """Accounts without a plan whose last login was 7 to 8 days ago."""
    t = as_timestamp(as_of)
    last = F.array_max(F.transform("login_history", lambda x: x["last_login"]))
    a = accounts.filter(F.col("pricing_plan").isNull() | F.col("pricing_plan.plan").isNull()) \
        .withColumn("last_login", last).filter(F.col("last_login").isNotNull())
    a = a.filter((F.col("last_login") >= t - F.expr("INTERVAL 8 DAYS"))
                 & (F.col("last_login") < t - F.expr("INTERVAL 7 DAYS")))
    seg = F.when(F.col("name").isNotNull() & F.col("industry_type").isNotNull(), "complete").otherwise("incomplete")
    return a.select("email", "last_login", seg.alias("segment"))


def resuming_subscriptions(accounts: DataFrame, as_of="2025-06-15 00:00:00") -> DataFrame:
    """Paused subscriptions resuming 6 to 7 days after ``as_of``."""
    t = as_timestamp(as_of)
    r = F.col("pricing_plan.resume_paused_subscription_at")
    return accounts.filter((r >= t + F.expr("INTERVAL 6 DAYS")) & (r < t + F.expr("INTERVAL 7 DAYS"))) \
        .select("email", F.col("pricing_plan.plan").alias("plan"), r.alias("resume_at"))


# --------------------------------------------------------- upload checks

def cleaned_file_name(c) -> Column:
    """File name without a final ' (digits)' before the extension, lower-cased."""
    x = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(x, " \\([0-9]+\\)(\\.[^.]*)?$", "$1"))


def duplicate_uploads(uploads: DataFrame) -> DataFrame:
    """Uploads whose cleaned name and row count equal one of the same
    account's two previous uploads. Positions come from the skew-safe
    ``number_rows``; the look-back is an equi-join on (email, position)."""
    d = uploads.dropDuplicates(["file_id"]).select(
        "file_id", "email", "upload_date", "record_count",
        cleaned_file_name("filename").alias("cleaned_name"))
    d = number_rows(d, ["email"], ["upload_date", "file_id"], name="_pos")
    # Each upload looks up the uploads one and two positions back with
    # exact (email, position) keys, so a bulk account's join stays linear.
    back = d.select("file_id", "email", "cleaned_name", "record_count",
                    F.explode(F.array(F.col("_pos") - 1, F.col("_pos") - 2)).alias("_want"))
    prev = d.select(F.col("email").alias("_e"), F.col("_pos").alias("_want"),
                    F.col("cleaned_name").alias("_pn"), F.col("record_count").alias("_pr"))
    j = back.join(prev, (back["email"] == prev["_e"]) & (back["_want"] == prev["_want"]), "left")
    same = F.coalesce((F.col("_pn") == F.col("cleaned_name")) & (F.col("_pr") == F.col("record_count")), F.lit(False))
    return j.groupBy("file_id", "email", "cleaned_name").agg(F.max(same).alias("is_duplicate"))


def dedupe_submissions(uploads: DataFrame, overwrite: bool = False) -> DataFrame:
    """Mark submissions whose payload hash the account already sent.

    The first submission per (email, hash) is found with an aggregate
    (partial aggregation absorbs hot keys) and joined back.
    """
    d = uploads.filter(F.col("input_data_hash").isNotNull()).dropDuplicates(["file_id"]) \
        .select("file_id", "email", "upload_date", F.lower("input_data_hash").alias("_h"))
    first = d.groupBy("email", "_h").agg(F.min(F.struct("upload_date", "file_id"))["file_id"].alias("first_file_id"))
    j = d.join(first, ["email", "_h"])
    rep = F.lit(False) if overwrite else (F.col("file_id") != F.col("first_file_id"))
    return j.select("file_id", "email", rep.alias("is_repeat"), "first_file_id")


def ledger_page(uploads: DataFrame, status: int = DELIVERED, page: int = 1, size: int = 10) -> DataFrame:
    """One page of each account's files with ``status``, newest first.

    The position filter is a top-k per account, which Spark evaluates with a
    partial limit before the shuffle, so a bulk account sends at most
    ``page * size`` rows per map task.
    """
    d = uploads.filter(F.col("status") == status).dropDuplicates(["file_id"])
    w = Window.partitionBy("email").orderBy(F.col("upload_date").desc(), F.col("file_id").asc())
    top = d.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= page * size) \
        .filter(F.col("pos") > (page - 1) * size)
    total = d.groupBy("email").agg(F.count(F.lit(1)).alias("total"))
    return top.join(total, "email").select("email", F.col("pos").cast("int"), "file_id", "filename",
                                           "upload_date", "record_count", "total")


SEARCH_SORTS = ["filename", "email", "model_name", "upload_date", "record_count", "status", "error"]


def ledger_search(uploads: DataFrame, email: str | None = None, status: int = DELIVERED, exclude: bool = True,
                  sort: str = "upload_date", descending: bool = True, page: int | None = None,
                  size: int = 10) -> DataFrame:
    """Uploads of one account or all, with or without a ``status``, numbered
    in the chosen order (nulls last, ties by file id); all of them or a page."""
    if sort not in SEARCH_SORTS:
        raise ValueError(f"sort must be one of {', '.join(SEARCH_SORTS)}, not {sort!r}")
    same = F.col("status").eqNullSafe(status)
    found = uploads.filter(~same if exclude else same)
    if email is not None:
        found = found.filter(F.col("email") == email)
    found = found.dropDuplicates(["file_id"])
    key = row_count(sort) if sort == "record_count" else F.col(sort)
    order = [key.desc_nulls_last() if descending else key.asc_nulls_last(), F.col("file_id").asc()]
    total = found.select(F.count(F.lit(1))).scalar()
    if page is None:
        rows = number_rows(found, [], order, name="pos")
    else:
        # Only the rows up to the page's end are kept, task by task.
        top = found.orderBy(*order).limit(page * size)
        rows = top.withColumn("pos", F.row_number().over(Window.orderBy(*order))).filter(F.col("pos") > (page - 1) * size)
    return rows.select(F.col("pos").cast("bigint"), "file_id", "email", "filename", "upload_date", "status",
                       "record_count", total.alias("total"))


def acceptance(confidence: Column, pct_below: Column, rows: Column, skip: Column) -> tuple[Column, Column]:
    """Whether a scored file may be delivered, and the reason if not: a low
    ``confidence``, or too few or too many leads below the threshold. Small
    files and industries that skip the check pass."""
    low = (rows > 10) & ~skip & F.coalesce((confidence > 0) & (confidence <= 50), F.lit(False))
    passes = ~low & (((pct_below >= 25) & (pct_below < 90)) | skip | (rows < 100))
    return passes, F.when(low, "confidence").when(~passes, "distribution")


def file_acceptance_gate(uploads: DataFrame, accounts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Whether each scored upload passes the confidence and distribution gate."""
    d = uploads.filter((F.col("status") >= 5) & F.col("confidence_insights").isNotNull()) \
        .dropDuplicates(["file_id"]).withColumn("n", row_count("record_count"))
    acc = _with_profile(accounts.select("email", "industry_type"), profiles).select("email", "skip_check")
    j = d.join(acc, "email", "left")
    pct = F.coalesce(F.col("confidence_insights.share_below_threshold"), F.lit(0.0)) * 100
    passes, reason = acceptance(F.col("confidence_insights.final_confidence"), pct, F.col("n"),
                                F.coalesce(F.col("skip_check"), F.lit(False)))
    return j.select("file_id", "email", passes.alias("passes"), reason.alias("reason"))


# ------------------------------------------------------------ ROI funnel

# Improvement of contact, appointment and close rates with scored lists.
ROI_IMPROVEMENT = {"contact": 1.35, "appointment": 1.25, "close": 1.20}


def roi_funnel(accounts: DataFrame, contact_rate: float = 10.0, appointment_rate: float = 30.0,
               close_rate: float = 20.0, job_value: float = 10000.0) -> DataFrame:
    """Leads -> contacts -> appointments -> deals -> revenue per account,
    current and improved. Monthly leads are the account's own monthly
    allowance (custom rows per month), else its credits."""
    leads = F.coalesce(F.col("custom_rows_per_month"), F.col("row_credits"), F.lit(0)).cast("double")

    def funnel(prefix, c_rate, a_rate, k_rate):
        contacts = F.floor(leads * c_rate / 100)
        appts = F.floor(contacts * a_rate / 100)
        deals = F.floor(appts * k_rate / 100)
        return [contacts.cast("bigint").alias(f"{prefix}_contacts"),
                appts.cast("bigint").alias(f"{prefix}_appointments"),
                deals.cast("bigint").alias(f"{prefix}_deals"),
                F.floor(deals * job_value).cast("bigint").alias(f"{prefix}_revenue")]

    f = ROI_IMPROVEMENT
    return accounts.select("email", leads.cast("bigint").alias("monthly_leads"),
                           *funnel("current", contact_rate, appointment_rate, close_rate),
                           *funnel("improved", contact_rate * f["contact"], appointment_rate * f["appointment"],
                                   close_rate * f["close"]))


# ------------------------------------------------------ credit deduction

POSTPAID_MARKER = "POSTPAID"


def deduct_credits(uploads: DataFrame, accounts: DataFrame, tiers: DataFrame) -> DataFrame:
    """Per delivered file, in completion order per account and month: the
    plan allowance left before it, the overrun beyond that allowance, the
    part covered by credits (the credit balance only decreases, so it is a
    running sum) and the price of the rest. Lead-generation files and
    post-paid plans consume no credits."""
    pt = plan_tiers(tiers)
    acc = accounts.select("email", F.upper("pricing_plan.plan").alias("_plan"),
                          F.coalesce(F.col("row_credits"), F.lit(0)).alias("_credits"),
                          "custom_rows_per_month")
    d = delivered_uploads(uploads).filter(F.col("completion_date").isNotNull()) \
        .withColumn("_src", F.lower(F.trim("source"))) \
        .select("file_id", "email", "rows", "completion_date", "_src",
                F.date_trunc("month", "completion_date").alias("_month"))
    d = number_rows(d, ["email", "_month"], ["completion_date", "file_id"], name="_k", running={"_used": "rows"})
    j = resolve_plan(d.join(acc, "email", "left"), "_plan", pt.select("plan"), "plan")
    j = j.join(pt.select("plan", "tiers", "monthly_rows"), "plan", "left")
    limit = F.when(F.col("plan") == "CUSTOM", F.coalesce("custom_rows_per_month", F.lit(0))) \
        .otherwise(F.coalesce("monthly_rows", F.lit(0)))
    exempt = F.coalesce(F.col("_src") == "lead_generation", F.lit(False)) | F.col("plan").contains(POSTPAID_MARKER)
    remaining = F.greatest(F.lit(0), limit - (F.col("_used") - F.col("rows")))
    overrun = F.when(exempt, 0).otherwise(F.greatest(F.lit(0), F.col("rows") - remaining))
    j = j.withColumn("remaining_before", remaining.cast("bigint")).withColumn("overrun", overrun.cast("bigint"))
    j = number_rows(j, ["email"], ["completion_date", "file_id"], name="_o", running={"_over": "overrun"})
    credits = F.coalesce(F.col("_credits"), F.lit(0))
    before = F.greatest(F.lit(0), credits - (F.col("_over") - F.col("overrun")))
    from_credits = F.least(before, F.col("overrun"))
    j = j.withColumn("from_credits", from_credits.cast("bigint")) \
        .withColumn("billable", (F.col("overrun") - F.col("from_credits")).cast("bigint")) \
        .withColumn("balance_after", (before - F.col("from_credits")).cast("bigint"))
    return j.select("file_id", "email", "plan", "rows", "remaining_before", "overrun", "from_credits", "billable",
                    tier_amount("billable", "tiers").alias("amount"), "balance_after")


def monthly_billing_run(accounts: DataFrame, uploads: DataFrame, payments: DataFrame, tiers: DataFrame,
                        year: int = 2025, month: int = 6) -> DataFrame:
    """Month-end run: post-paid invoices, roll-over credits and repriced
    failed payments, combined into one update row per account."""
    last_day = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).isoformat()
    inv = postpaid_invoices(accounts, uploads, tiers, year, month).select(
        "email", F.col("amount").alias("invoice_amount"), "cohort", F.col("status").alias("invoice_status"))
    roll = rollover_credits(accounts, uploads, tiers, last_day).select("email", "added", "new_roll_over")
    rep = reprice_failed_payments(payments, accounts, tiers).groupBy("email").agg(
        F.count(F.lit(1)).alias("repriced_payments"), F.sum("amount").cast("decimal(18,4)").alias("repriced_amount"))
    base = accounts.select("email", F.coalesce("roll_over_credits", F.lit(0)).alias("_rolled"))
    out = base.join(inv, "email", "left").join(roll, "email", "left").join(rep, "email", "left")
    return out.select("email", "invoice_amount", "cohort", "invoice_status",
                      F.coalesce("added", F.lit(0)).cast("bigint").alias("rolled_over"),
                      F.coalesce("new_roll_over", "_rolled").cast("bigint").alias("roll_over_credits"),
                      F.coalesce("repriced_payments", F.lit(0)).cast("bigint").alias("repriced_payments"),
                      "repriced_amount")


def write_billing_run(run: DataFrame, path: str, year: int, month: int) -> None:
    """Write the run's account updates to ``path/period=YYYY-MM`` (idempotent)."""
    run.write.mode("overwrite").parquet(f"{path}/period={year:04d}-{month:02d}")


def account_promotions(accounts: DataFrame, promos: DataFrame, as_of="2025-06-15") -> DataFrame:
    """Promotions that run on a day, for every account whose plan they name."""
    day = as_date(as_of)
    running = promos.filter((F.col("start_date") <= day) & (F.col("end_date") >= day)).select(
        "coupon_code", "offer_name", "discount_percent",
        F.explode(F.array_distinct("applicable_pricing_plans")).alias("plan"))
    return accounts.select("email", F.col("pricing_plan.plan").alias("plan")).join(bounded_broadcast(running), "plan") \
        .select("email", "coupon_code", "offer_name", "discount_percent")
