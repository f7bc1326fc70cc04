"""Reference SQL (DuckDB dialect) for the ledger and billing reports.

Each statement reads the raw tables as views named after them and states
what the matching operator in ``leadspark.operators.ledger`` returns with
its default parameters. Tests run both and compare.
"""

# Row count of a ledger document: commas and white space removed, digits only, else 0.
ROWS = (r"CASE WHEN regexp_full_match(regexp_replace(record_count, '[,\s]', '', 'g'), '[0-9]+') "
        r"THEN TRY_CAST(regexp_replace(record_count, '[,\s]', '', 'g') AS BIGINT) ELSE 0 END")
UPLOADS = f"(SELECT DISTINCT ON (file_id) *, {ROWS} AS rows FROM upload_files)"
DELIVERED = f"(SELECT * FROM {UPLOADS} WHERE status = 7)"
PROFILES = "(SELECT *, lower(trim(industry)) AS ik FROM industry_profiles)"
MONEY = (r"CASE WHEN regexp_full_match(regexp_replace(invoice_amount, '[$,\s]', '', 'g'), "
         r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') "
         r"THEN TRY_CAST(regexp_replace(invoice_amount, '[$,\s]', '', 'g') AS DECIMAL(24,6)) END")


def ts(value: str) -> str:
    return f"TIMESTAMPTZ '{value}+00'"


def window(start: str, end: str) -> str:
    return f"completion_date >= {ts(start)} AND completion_date < {ts(end)}"


PLATFORM_TOTALS_SQL = f"""
SELECT CAST(COALESCE(SUM(rows), 0) AS BIGINT) AS total_rows,
       CAST(FLOOR(COALESCE(SUM(rows), 0) * 0.4099) AS BIGINT) AS mailers_saved,
       CAST(FLOOR(COALESCE(SUM(rows), 0) * 0.0598) AS BIGINT) AS paper_saved
FROM {DELIVERED}"""

CREDITS_USED_SQL = f"""
SELECT email, COUNT(*) AS files, CAST(SUM(rows) AS BIGINT) AS rows
FROM {DELIVERED} WHERE {window('2025-01-01 00:00:00', '2025-02-01 00:00:00')}
GROUP BY email"""

USAGE_FOR_MONTH_SQL = f"""
SELECT a.email, a.pricing_plan.plan AS plan, CAST(COALESCE(s.rows, 0) AS BIGINT) AS rows
FROM accounts a LEFT JOIN (SELECT email, SUM(rows) AS rows FROM {DELIVERED}
  WHERE {window('2025-06-01 00:00:00', '2025-07-01 00:00:00')} GROUP BY email) s USING (email)
WHERE a.pricing_plan.plan IS NOT NULL"""

LEADS_BY_SOURCE_SQL = f"""
SELECT email, CASE WHEN lower(trim(source)) IS NULL OR lower(trim(source)) = '' THEN 'unknown'
                   ELSE lower(trim(source)) END AS source_key,
       COUNT(*) AS files, CAST(SUM(rows) AS BIGINT) AS rows
FROM {DELIVERED} GROUP BY 1, 2"""

LIFETIME_TOTALS_SQL = f"""
SELECT a.email, CAST(COALESCE(r.total_rows, 0) AS BIGINT) AS total_rows,
       CAST(COALESCE(p.total_spend, 0) AS DECIMAL(18,2)) AS total_spend
FROM accounts a
LEFT JOIN (SELECT email, SUM(rows) AS total_rows FROM {DELIVERED} GROUP BY email) r USING (email)
LEFT JOIN (SELECT email, SUM({MONEY}) AS total_spend FROM payments WHERE error IS NOT TRUE GROUP BY email) p
  USING (email)"""

ACCOUNT_TREE_SQL = """
SELECT parent_email, list_sort(list_distinct(list(email))) AS children
FROM accounts WHERE parent_email IS NOT NULL GROUP BY parent_email"""

REFERRAL_REPORT_SQL = f"""
SELECT a.referrer, a.email, CAST(COALESCE(r.rows, 0) AS BIGINT) AS rows
FROM accounts a LEFT JOIN (SELECT email, SUM(rows) AS rows FROM {DELIVERED} GROUP BY email) r USING (email)
WHERE a.referrer IS NOT NULL"""

CUSTOMER_INSIGHTS_SQL = f"""
WITH per AS (
  SELECT email, SUM(CASE WHEN status = 7 THEN rows ELSE 0 END) AS rows,
         COUNT(DISTINCT model_name) AS models, COUNT(*) FILTER (WHERE status = 2) AS new_files
  FROM {UPLOADS} GROUP BY email),
f AS (
  SELECT a.email, COALESCE(p.savings_factor, (SELECT savings_factor FROM {PROFILES} WHERE ik = 'other')) AS factor
  FROM accounts a LEFT JOIN {PROFILES} p ON lower(trim(a.industry_type)) = p.ik)
SELECT f.email, CAST(COALESCE(per.rows, 0) AS BIGINT) AS rows,
       CAST(FLOOR(COALESCE(per.rows, 0) * 0.4099) AS BIGINT) AS mailers_saved,
       CAST(COALESCE(FLOOR(FLOOR(COALESCE(per.rows, 0) * 0.4099) * f.factor), 0) AS BIGINT) AS dollars_saved,
       CAST(COALESCE(per.models, 0) AS BIGINT) AS models, CAST(COALESCE(per.new_files, 0) AS BIGINT) AS new_files
FROM f LEFT JOIN per USING (email)"""

CUSTOMER_PROFILE_SQL = f"""
SELECT a.email, COALESCE(p.industry, 'unknown') AS industry, p.threshold, p.savings_factor, p.skip_check,
       a.pricing_plan.plan AS plan, CAST(COALESCE(len(a.login_history), 0) AS INTEGER) AS logins
FROM accounts a LEFT JOIN {PROFILES} p ON lower(trim(a.industry_type)) = p.ik"""

PLAN_ROWS = "(SELECT upper(plan) AS plan, MAX(monthly_rows) AS monthly_rows FROM price_tiers GROUP BY 1)"

ROWS_LEFT_SQL = f"""
WITH used AS (SELECT email, SUM(rows) AS used FROM {DELIVERED}
              WHERE {window('2025-06-01 00:00:00', '2025-07-01 00:00:00')} GROUP BY email),
a AS (SELECT email, upper(pricing_plan.plan) AS plan, pricing_plan.stripe_subscription_status AS st,
             COALESCE(row_credits, 0) AS credits, custom_rows_per_month FROM accounts)
SELECT a.email, a.plan, CAST(COALESCE(u.used, 0) AS BIGINT) AS used,
       CAST(CASE WHEN a.plan IS NULL OR a.plan = 'PAYASYOUGO' OR a.st = 'paused' THEN a.credits
            ELSE (CASE WHEN a.plan = 'CUSTOM' THEN COALESCE(a.custom_rows_per_month, 0)
                       ELSE COALESCE(p.monthly_rows, 0) END) - COALESCE(u.used, 0) + a.credits END AS BIGINT)
         AS allowed
FROM a LEFT JOIN used u USING (email) LEFT JOIN {PLAN_ROWS} p USING (plan)"""

ROLLOVER_CREDITS_SQL = f"""
WITH used AS (SELECT email, SUM(rows) AS used FROM {DELIVERED}
              WHERE {window('2025-06-01 00:00:00', '2025-07-01 00:00:00')} GROUP BY email),
a AS (SELECT a.email, p.monthly_rows, COALESCE(a.roll_over_credits, 0) AS rolled, COALESCE(u.used, 0) AS used
      FROM accounts a JOIN {PLAN_ROWS} p ON upper(a.pricing_plan.plan) = p.plan
      LEFT JOIN used u ON u.email = a.email
      WHERE a.pricing_plan.stripe_subscription_status = 'active' AND p.monthly_rows > 0)
SELECT email, CAST(greatest(0, monthly_rows - used) AS BIGINT) AS remaining,
       CAST(greatest(0, least(monthly_rows * 2 - rolled, greatest(0, monthly_rows - used))) AS BIGINT) AS added,
       CAST(rolled + greatest(0, least(monthly_rows * 2 - rolled, greatest(0, monthly_rows - used))) AS BIGINT)
         AS new_roll_over
FROM a"""

DORMANT_ACCOUNTS_SQL = f"""
WITH a AS (
  SELECT email, name, industry_type, list_max(list_transform(login_history, lambda x: x.last_login)) AS last_login
  FROM accounts WHERE pricing_plan IS NULL OR pricing_plan.plan IS NULL)
SELECT email, last_login,
       CASE WHEN name IS NOT NULL AND industry_type IS NOT NULL THEN 'complete' ELSE 'incomplete' END AS segment
FROM a WHERE last_login >= {ts('2025-06-07 00:00:00')} AND last_login < {ts('2025-06-08 00:00:00')}"""

RESUMING_SUBSCRIPTIONS_SQL = f"""
SELECT email, pricing_plan.plan AS plan, pricing_plan.resume_paused_subscription_at AS resume_at
FROM accounts
WHERE pricing_plan.resume_paused_subscription_at >= {ts('2025-06-21 00:00:00')}
  AND pricing_plan.resume_paused_subscription_at < {ts('2025-06-22 00:00:00')}"""


def priced(n: str, plan: str) -> str:
    """Graduated price of ``n`` rows under ``plan`` (price_tiers)."""
    first = f"(SELECT cost_per_row FROM price_tiers t WHERE upper(t.plan) = {plan} ORDER BY lo LIMIT 1)"
    match = f"(SELECT cost_per_row FROM price_tiers t WHERE upper(t.plan) = {plan} AND t.lo <= {n} " \
            f"ORDER BY lo DESC LIMIT 1)"
    return (f"CASE WHEN {n} = 0 THEN CAST(0 AS DECIMAL(18,4)) "
            f"WHEN {n} < 1000 THEN CAST({n} * {first} AS DECIMAL(18,4)) "
            f"ELSE CAST(round({n} * {match}, 0) AS DECIMAL(18,4)) END")


TIER_PRICE_SQL = f"""
WITH d AS (
  SELECT u.file_id, u.email, u.rows AS n,
         CASE WHEN upper(a.pricing_plan.plan) IN (SELECT upper(plan) FROM price_tiers)
              THEN upper(a.pricing_plan.plan) ELSE 'PAYASYOUGO' END AS plan
  FROM {DELIVERED} u LEFT JOIN accounts a USING (email))
SELECT file_id, email, plan, CAST(n AS BIGINT) AS n, {priced('n', 'd.plan')} AS amount FROM d"""

LEDGER_PAGE_SQL = f"""
WITH d AS (SELECT * FROM {UPLOADS} WHERE status = 7),
r AS (SELECT *, row_number() OVER (PARTITION BY email ORDER BY upload_date DESC, file_id) AS pos,
             COUNT(*) OVER (PARTITION BY email) AS total FROM d)
SELECT email, CAST(pos AS INTEGER) AS pos, file_id, filename, upload_date, record_count, CAST(total AS BIGINT) AS total
FROM r WHERE pos BETWEEN 1 AND 10"""

FILE_ACCEPTANCE_GATE_SQL = f"""
WITH d AS (
  SELECT u.file_id, u.email, u.rows AS n, COALESCE(p.skip_check, false) AS skip,
         u.confidence_insights.final_confidence AS conf,
         100 * COALESCE(u.confidence_insights.share_below_threshold, 0) AS pct
  FROM {UPLOADS} u LEFT JOIN accounts a USING (email)
  LEFT JOIN {PROFILES} p ON lower(trim(a.industry_type)) = p.ik
  WHERE u.status >= 5 AND u.confidence_insights IS NOT NULL),
g AS (SELECT *, (n > 10 AND NOT skip AND conf IS NOT NULL AND conf > 0 AND conf <= 50) AS low FROM d)
SELECT file_id, email, (NOT low AND ((pct >= 25 AND pct < 90) OR skip OR n < 100)) AS passes,
       CASE WHEN low THEN 'confidence'
            WHEN NOT ((pct >= 25 AND pct < 90) OR skip OR n < 100) THEN 'distribution' END AS reason
FROM g"""

DEDUPE_SUBMISSIONS_SQL = """
WITH d AS (SELECT DISTINCT ON (file_id) file_id, email, upload_date, lower(input_data_hash) AS h
           FROM upload_files WHERE input_data_hash IS NOT NULL),
f AS (SELECT *, first_value(file_id) OVER (PARTITION BY email, h ORDER BY upload_date, file_id) AS first_file_id
      FROM d)
SELECT file_id, email, file_id <> first_file_id AS is_repeat, first_file_id FROM f"""

DUPLICATE_UPLOADS_SQL = """
WITH d AS (SELECT DISTINCT ON (file_id) file_id, email, upload_date, record_count,
                  lower(regexp_replace(filename, ' \\([0-9]+\\)(\\.[^.]*)?$', '\\1')) AS cleaned_name
           FROM upload_files),
w AS (SELECT *, lag(cleaned_name, 1) OVER o AS n1, lag(record_count, 1) OVER o AS r1,
             lag(cleaned_name, 2) OVER o AS n2, lag(record_count, 2) OVER o AS r2
      FROM d WINDOW o AS (PARTITION BY email ORDER BY upload_date, file_id))
SELECT file_id, email, cleaned_name,
       COALESCE((n1 = cleaned_name AND r1 = record_count) OR (n2 = cleaned_name AND r2 = record_count), false)
         AS is_duplicate
FROM w"""

ACCOUNT_ROLLUP_SQL = f"""
WITH used AS (SELECT email, SUM(rows) AS used FROM {DELIVERED}
              WHERE {window('2025-01-01 00:00:00', '2025-02-01 00:00:00')} GROUP BY email),
g AS (SELECT a.email, CASE WHEN a.parent_email <> a.email AND a.parent_email IN (SELECT email FROM accounts)
                           THEN a.parent_email ELSE a.email END AS group_email,
             COALESCE(u.used, 0) AS used
      FROM accounts a LEFT JOIN used u USING (email))
SELECT CASE GROUPING(group_email, email) WHEN 0 THEN 'child' WHEN 1 THEN 'group' ELSE 'total' END AS level,
       group_email, email, CAST(SUM(used) AS BIGINT) AS used
FROM g GROUP BY ROLLUP (group_email, email)"""

PARENT_REPORT_SQL = f"""
WITH kids AS (SELECT parent_email, email AS child FROM accounts
              WHERE parent_email IS NOT NULL AND parent_email <> email
                AND parent_email IN (SELECT email FROM accounts)),
per AS (SELECT email AS child, COUNT(*) AS files, SUM(rows) AS rows, SUM(COALESCE(rows_below_100, 0)) AS below
        FROM {DELIVERED} GROUP BY email)
SELECT parent_email, CAST(COUNT(*) AS INTEGER) AS children, CAST(COALESCE(SUM(files), 0) AS BIGINT) AS files,
       CAST(COALESCE(SUM(rows), 0) AS BIGINT) AS rows, CAST(COALESCE(SUM(below), 0) AS BIGINT) AS below_100,
       CAST(COALESCE(SUM(below), 0) * 0.67 AS DOUBLE) AS saving
FROM kids LEFT JOIN per USING (child) GROUP BY parent_email"""

CYCLE_CREDITS_SQL = f"""
WITH a AS (SELECT email, day(timezone('UTC', to_timestamp(pricing_plan.current_period_end))) AS anchor
           FROM accounts WHERE pricing_plan.current_period_end IS NOT NULL),
c AS (SELECT email,
        CASE WHEN make_date(2025, 6, least(anchor, 30)) <= DATE '2025-06-15'
             THEN make_date(2025, 6, least(anchor, 30)) ELSE make_date(2025, 5, least(anchor, 31)) END AS cycle_start
      FROM a)
SELECT c.email, c.cycle_start, CAST(COALESCE(SUM(d.rows), 0) AS BIGINT) AS used
FROM c LEFT JOIN {DELIVERED} d ON d.email = c.email
  AND d.completion_date >= CAST(c.cycle_start AS TIMESTAMP) AT TIME ZONE 'UTC'
  AND d.completion_date < {ts('2025-06-16 00:00:00')}
GROUP BY c.email, c.cycle_start"""

LEAD_ORDER_COST_SQL = f"""
WITH o AS (SELECT order_id, email, lead_count,
             SUM(lead_count) OVER (PARTITION BY email ORDER BY created_at, order_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
           FROM lead_orders WHERE lead_count IS NOT NULL),
j AS (SELECT o.*, greatest(0, COALESCE(a.row_credits, 0) - (o.cum - o.lead_count)) AS before,
             CASE WHEN upper(a.pricing_plan.plan) IN (SELECT upper(plan) FROM price_tiers)
                  THEN upper(a.pricing_plan.plan) ELSE 'PAYASYOUGO' END AS plan
      FROM o LEFT JOIN accounts a USING (email)),
k AS (SELECT *, least(before, lead_count) AS from_credits, lead_count - least(before, lead_count) AS billable
      FROM j)
SELECT order_id, email, CAST(from_credits AS BIGINT) AS from_credits, CAST(billable AS BIGINT) AS billable,
       {priced('billable', 'k.plan')} AS amount, CAST(before - from_credits AS BIGINT) AS balance_after
FROM k"""

REPRICE_FAILED_PAYMENTS_SQL = f"""
WITH p AS (SELECT payment_id, email, meta_data.rows AS rows, upper(meta_data.plan) AS meta_plan
           FROM payments WHERE (error IS TRUE OR ({MONEY}) IS NULL) AND meta_data.rows IS NOT NULL),
j AS (SELECT p.payment_id, p.email, p.rows,
             greatest(0, p.rows - COALESCE(a.row_credits, 0)) AS billable,
             COALESCE(p.meta_plan, upper(a.pricing_plan.plan), 'PAYASYOUGO') AS plan
      FROM p LEFT JOIN accounts a USING (email))
SELECT payment_id, email, CAST(rows AS BIGINT) AS rows, CAST(billable AS BIGINT) AS billable, plan,
       CASE WHEN plan IN (SELECT upper(plan) FROM price_tiers) THEN {priced('billable', 'j.plan')} END AS amount
FROM j"""

QUERIES = {
    "platform_totals": PLATFORM_TOTALS_SQL,
    "credits_used": CREDITS_USED_SQL,
    "usage_for_month": USAGE_FOR_MONTH_SQL,
    "leads_by_source": LEADS_BY_SOURCE_SQL,
    "lifetime_totals": LIFETIME_TOTALS_SQL,
    "account_tree": ACCOUNT_TREE_SQL,
    "referral_report": REFERRAL_REPORT_SQL,
    "customer_insights": CUSTOMER_INSIGHTS_SQL,
    "customer_profile": CUSTOMER_PROFILE_SQL,
    "rows_left": ROWS_LEFT_SQL,
    "rollover_credits": ROLLOVER_CREDITS_SQL,
    "dormant_accounts": DORMANT_ACCOUNTS_SQL,
    "resuming_subscriptions": RESUMING_SUBSCRIPTIONS_SQL,
    "tier_price": TIER_PRICE_SQL,
    "ledger_page": LEDGER_PAGE_SQL,
    "file_acceptance_gate": FILE_ACCEPTANCE_GATE_SQL,
    "dedupe_submissions": DEDUPE_SUBMISSIONS_SQL,
    "duplicate_uploads": DUPLICATE_UPLOADS_SQL,
    "account_rollup": ACCOUNT_ROLLUP_SQL,
    "parent_report": PARENT_REPORT_SQL,
    "cycle_credits": CYCLE_CREDITS_SQL,
    "lead_order_cost": LEAD_ORDER_COST_SQL,
    "reprice_failed_payments": REPRICE_FAILED_PAYMENTS_SQL,
}
