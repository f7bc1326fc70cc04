"""Reference SQL (DuckDB dialect) for facts of outside services, owners'
master lists, promotions and feature drift."""

from leadspark.operators.drift import FEATURES
from leadspark.operators.leads_sql import age, zip5
from leadspark.operators.more_sql import LATEST_PERSON, _title
from leadspark.operators.services import ORGANISATION_WORDS

BLANKS = r"' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def one_line(c: str) -> str:
    return f"nullif(lower(regexp_replace(trim({c}, {BLANKS}), '\\s+', ' ', 'g')), '')"


ACCOUNT_PROMOTIONS_SQL = """
SELECT a.email, p.coupon_code, p.offer_name, p.discount_percent
FROM accounts a JOIN promos p ON list_contains(p.applicable_pricing_plans, a.pricing_plan.plan)
WHERE DATE '2025-06-15' BETWEEN p.start_date AND p.end_date"""

BUSINESS_APPEND_SQL = f"""
WITH o AS (SELECT DISTINCT owner_full_name AS name FROM leads
           WHERE list_has_any(string_split(upper(owner_full_name), ' '), {ORGANISATION_WORDS})),
f AS (SELECT o.name, min(b.business_id) AS business_id
      FROM o JOIN business_registry b ON contains(upper(b.company_name), upper(o.name)) GROUP BY o.name)
SELECT l.file_id, l.line_no, b.business_id, b.employees_estimate, b.sales_estimate
FROM leads l LEFT JOIN f ON f.name = l.owner_full_name LEFT JOIN business_registry b ON b.business_id = f.business_id"""

BUILDING_INSIGHTS_APPEND_SQL = """
WITH a AS (SELECT latitude, longitude,
                  arg_min(struct_pack(r := api_response), (-epoch_us(fetched_at), api_response IS NULL, api_response)).r AS r
           FROM service_cache WHERE source = 'building' GROUP BY 1, 2),
j AS (SELECT latitude, longitude, CASE WHEN json_valid(r) AND json_type(TRY(r::JSON)) = 'OBJECT' THEN r::JSON END AS j FROM a),
d AS (SELECT *, list_filter(CAST(json_extract(j, '$.solarPotential.financialAnalyses') AS JSON[]),
                            lambda x: json_extract_string(x, '$.defaultBill') = 'true')[1] AS d FROM j)
SELECT l.file_id, l.line_no,
  CASE WHEN property_latitude IS NULL OR property_longitude IS NULL THEN 'no coordinates'
       WHEN d.latitude IS NULL THEN 'not found' WHEN j IS NULL THEN 'bad answer' END AS insights_error,
  CAST(json_extract_string(j, '$.solarPotential.maxArrayPanelsCount') AS BIGINT) AS panels,
  CAST(json_extract_string(j, '$.solarPotential.maxSunshineHoursPerYear') AS DOUBLE) AS sunshine_hours,
  CASE WHEN j IS NOT NULL THEN CAST(COALESCE(json_array_length(j, '$.solarPotential.roofSegmentStats'), 0) AS INTEGER) END
    AS roof_segments,
  CAST(json_extract_string(d, '$.financialDetails.remainingLifetimeUtilityBill.units') AS BIGINT) AS utility_bill,
  CAST(json_extract_string(d, '$.financialDetails.federalIncentive.units') AS BIGINT) AS federal_incentive,
  CAST(json_extract_string(d, '$.financialDetails.solarPercentage') AS DOUBLE) AS solar_percentage,
  CAST(json_extract_string(d, '$.cashPurchaseSavings.paybackYears') AS DOUBLE) AS payback_years
FROM leads l LEFT JOIN d ON d.latitude = property_latitude AND d.longitude = property_longitude"""

OWNER_AGE_APPEND_SQL = f"""
WITH p AS {LATEST_PERSON},
ins AS (SELECT DISTINCT u.file_id FROM upload_files u JOIN accounts a USING (email)
        WHERE lower(trim(a.industry_type)) = 'insurance'),
m AS (SELECT first_name, last_name, address, zip_code, arg_min(age, (-epoch_us(fetched_at), age)) AS age
      FROM service_cache WHERE source = 'match_service' AND age IS NOT NULL GROUP BY 1, 2, 3, 4),
n AS (SELECT first_name, arg_min(age, (-epoch_us(fetched_at), age)) AS age
      FROM service_cache WHERE source = 'first_name' AND age IS NOT NULL GROUP BY 1),
l AS (SELECT *, nullif(regexp_extract(COALESCE(nullif(trim(owner_first_name, {BLANKS}), ''), trim(
             CASE WHEN contains(owner_full_name, ',') THEN string_split(owner_full_name, ',')[2] ELSE owner_full_name END,
             {BLANKS})), '^\\S+'), '') AS fn FROM leads),
s AS (SELECT l.file_id, l.line_no, {age('substr(p.b.date_of_birth, 1, 6)')} AS a, CASE WHEN ins.file_id IS NOT NULL THEN m.age END AS b,
             n.age AS c
      FROM l LEFT JOIN p ON p.full_name = l.owner_full_name AND p.street = {_title('l.property_address')}
      LEFT JOIN ins ON ins.file_id = l.file_id
      LEFT JOIN m ON m.first_name = fn AND m.last_name = l.owner_last_name
        AND m.address = lower(trim(l.mail_street_address, {BLANKS})) AND m.zip_code = {zip5('l.mail_zip_code')}
      LEFT JOIN n ON n.first_name = fn)
SELECT file_id, line_no, CAST(COALESCE(a, b, c) AS INTEGER) AS age,
       CASE WHEN a IS NOT NULL THEN 'person' WHEN b IS NOT NULL THEN 'match_service' WHEN c IS NOT NULL THEN 'first_name'
            ELSE 'Unknown' END AS age_source
FROM s"""

CRM_CONTACT_ENRICHMENT_SQL = f"""
WITH c AS (SELECT email, platform, record_id,
                  arg_min(struct_pack(p := properties), (-epoch_us(exported_at), properties IS NULL, properties)).p AS p
           FROM crm_contacts GROUP BY 1, 2, 3),
v AS (SELECT email, platform, record_id, CASE WHEN json_valid(p) THEN p::JSON END AS j FROM c),
w AS (SELECT email, platform, record_id, COALESCE(json_extract_string(j, '$.firstname.value'), '') AS first_name,
             COALESCE(json_extract_string(j, '$.lastname.value'), '') AS last_name,
             COALESCE(json_extract_string(j, '$.email.value'), '') AS contact_email,
             COALESCE(json_extract_string(j, '$.phone.value'), '') AS phone FROM v),
f AS (SELECT lower(trim(email_address, {BLANKS})) AS address,
             arg_min(struct_pack(b := date_of_birth, g := gender, e := education, h := household_income, t := phone_number),
                     (-epoch_us(fetched_at), date_of_birth IS NULL, date_of_birth, gender IS NULL, gender, education IS NULL,
                      education, household_income IS NULL, household_income, phone_number IS NULL, phone_number)) AS f
      FROM service_cache WHERE source = 'email' GROUP BY 1)
SELECT email, platform, record_id, first_name, last_name, contact_email,
       CASE WHEN trim(phone, {BLANKS}) = '' THEN COALESCE(f.t, phone) ELSE phone END AS phone, f.address IS NOT NULL AS matched,
       f.f.b AS date_of_birth, f.f.g AS gender, f.f.e AS education, f.f.h AS household_income
FROM w LEFT JOIN f ON address <> '' AND address = lower(trim(contact_email, {BLANKS}))""".replace("(f.t,", "(f.f.t,")

_NEWEST = ", ".join(
    f"arg_max({f}, (upload_date, file_id, line_no, {f})) FILTER ({f} IS NOT NULL AND {known}) AS {f}" for f, known in [
        ("owner_full_name", f"trim(owner_full_name, {BLANKS}) <> ''"), ("phone1", f"trim(phone1, {BLANKS}) <> ''"),
        ("email_address", f"trim(email_address, {BLANKS}) <> ''"), ("market_price", "NOT isnan(market_price)"),
        ("do_not_mail", f"trim(do_not_mail, {BLANKS}) <> ''")])

ACCOUNT_LEAD_MASTER_SQL = f"""
WITH u AS (SELECT DISTINCT file_id, email AS account, upload_date FROM upload_files),
l AS (SELECT *, {one_line('property_address')} AS address, {zip5('property_zip_code')} AS zip5 FROM leads JOIN u USING (file_id))
SELECT account AS email, address, zip5, {_NEWEST}, COUNT(DISTINCT file_id) AS files,
       MIN(upload_date) AS first_seen, MAX(upload_date) AS last_seen
FROM l WHERE address IS NOT NULL AND zip5 IS NOT NULL GROUP BY account, address, zip5"""

FEATURE_DRIFT_REPORT_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT file_id, inquiry, '{f}' AS feature, CAST({f} AS DOUBLE) AS x FROM leads" for f in FEATURES) + """),
f AS (SELECT file_id, feature, COUNT(*) AS rows FROM v WHERE inquiry IS NULL GROUP BY 1, 2),
k AS (SELECT * FROM v WHERE x IS NOT NULL AND NOT isnan(x)),
points AS (SELECT file_id, feature, x, 1 AS own, 0 AS train FROM k WHERE inquiry IS NULL UNION ALL
           SELECT f.file_id, feature, x, 0, 1 FROM k JOIN f USING (feature) WHERE inquiry IS NOT NULL),
c AS (SELECT file_id, feature, SUM(own) OVER w AS a, SUM(train) OVER w AS b, SUM(own) OVER g AS n, SUM(train) OVER g AS m
      FROM points WINDOW w AS (PARTITION BY file_id, feature ORDER BY x RANGE UNBOUNDED PRECEDING),
                         g AS (PARTITION BY file_id, feature)),
d AS (SELECT file_id, feature, ANY_VALUE(n) AS n, ANY_VALUE(m) AS m,
             MAX(CASE WHEN n > 0 AND m > 0 THEN abs(a / n - b / m) END) AS ks FROM c GROUP BY 1, 2)
SELECT f.file_id, f.feature, f.rows, CAST(COALESCE(n, 0) AS BIGINT) AS n, ks, ks > 1.36 * sqrt((n + m) / (n * m)) AS drifted
FROM f LEFT JOIN d USING (file_id, feature)"""

QUERIES = {
    "account_promotions": ACCOUNT_PROMOTIONS_SQL,
    "business_append": BUSINESS_APPEND_SQL,
    "building_insights_append": BUILDING_INSIGHTS_APPEND_SQL,
    "owner_age_append": OWNER_AGE_APPEND_SQL,
    "crm_contact_enrichment": CRM_CONTACT_ENRICHMENT_SQL,
    "account_lead_master": ACCOUNT_LEAD_MASTER_SQL,
    "feature_drift_report": FEATURE_DRIFT_REPORT_SQL,
}
