"""Reference SQL (DuckDB dialect) for name cleaning, null profiles, cache
look-ups, correlations, delivery order, ranked ZIPs, text weights and
post-paid invoices. Statements read the raw tables as views named after
them and state what the matching jobs return with default parameters.
"""

from leadspark.functions.text import US_STATES
from leadspark.operators.leads_sql import S, zip5
from leadspark.operators.ledger_sql import DELIVERED, priced, window

# Lead columns other than the row key, in table order.
LEAD_VALUE_COLUMNS = [
    "owner_full_name", "owner_first_name", "owner_last_name", "owner_2_first_name", "owner_2_last_name",
    "mail_street_address", "mail_city", "mail_state_name_short_code", "mail_zip_code", "property_address",
    "property_city", "property_state_name_short_code", "property_zip_code", "property_county", "property_latitude",
    "property_longitude", "apn", "property_type", "lot_acreage", "living_area_sqft", "num_bedrooms", "num_bathrooms",
    "year_built", "market_price", "last_sale_price", "last_sale_date", "estimated_equity", "equity_percent",
    "owner_occupied", "do_not_mail", "absentee_owner", "deceased", "phone1", "phone1_type", "phone2", "phone2_type",
    "email_address", "dateofbirth", "ownrent", "maritalstatus", "householdincome", "education", "presenceofchildren",
    "demo_gender", "lengthofresidence", "householdsize", "flood_zone_code", "inquiry"]
DOUBLE_COLUMNS = ["property_latitude", "property_longitude", "lot_acreage", "living_area_sqft", "market_price",
                  "last_sale_price", "estimated_equity", "equity_percent"]

MISSING_COUNTS_SQL = f"""
SELECT file_id, line_no,
       CAST({' + '.join(f'CAST({c} IS NULL AS INTEGER)' for c in LEAD_VALUE_COLUMNS)} AS INTEGER) AS missing_count,
       COALESCE(trim(owner_full_name) = '', true) AS full_name_missing
FROM leads"""


def _null(c: str) -> str:
    return f"({c} IS NULL OR isinf({c}))" if c in DOUBLE_COLUMNS else f"{c} IS NULL"


DROP_SPARSE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"SELECT file_id, '{c}' AS column_name, COUNT(*) FILTER (WHERE {_null(c)}) / COUNT(*) AS null_share, "
    f"COUNT(*) FILTER (WHERE {_null(c)}) / COUNT(*) < 0.5 AS kept FROM leads GROUP BY file_id"
    for c in LEAD_VALUE_COLUMNS)


def _title(c: str) -> str:
    runs = f"regexp_extract_all({c}, '(\\pL+|[^\\pL]+)', 1)"
    return (f"CASE WHEN {c} IS NOT NULL THEN array_to_string(list_transform({runs}, lambda r: "
            f"CASE WHEN regexp_matches(r, '^\\pL') THEN upper(r[1]) || lower(r[2:]) ELSE r END), '') END")


def _state(c: str) -> str:
    cases = " ".join(f"WHEN '{name}' THEN '{code}'" for name, code in US_STATES.items())
    return f"CASE WHEN length({c}) = 2 THEN {c} ELSE CASE {_title(c)} {cases} END END"


STATE_ABBREV_SQL = f"""
SELECT file_id, line_no, {_state('mail_state_name_short_code')} AS mail_state,
       {_state('property_state_name_short_code')} AS property_state
FROM leads"""

SALUTATIONS = "['Mr.', 'Ms.', 'Mrs.', 'Dr.', 'Miss', 'Sir', 'Madam', 'Sir/Madam', 'Jr', 'Sr', 'Jr.', 'Sr.']"

CLEAN_OWNER_NAME_SQL = f"""
WITH c AS (SELECT file_id, line_no,
             regexp_replace(regexp_replace(replace(owner_full_name, '(hidden)', ''), '[^a-zA-Z.,'' \\-]', '', 'g'),
                            '\\s+', ' ', 'g') AS cleaned FROM leads)
SELECT file_id, line_no, cleaned,
       CASE WHEN cleaned IS NOT NULL THEN array_to_string(list_filter(string_split_regex(cleaned, '\\s+'),
            lambda p: length(p) > 1 AND NOT list_contains({SALUTATIONS}, p)), ' ') END AS stripped
FROM c"""

SUFFIXES = [("\\bJR\\b\\.?", "JR"), ("\\bSR\\b\\.?", "SR"), ("\\b(?:II|III)\\b", None), ("\\bIV\\b", "IV"),
            ("\\bV\\b", "V"), ("\\bVI\\b", "VI"), ("\\bJUNIOR\\b", "JUNIOR"), ("\\bSENIOR\\b", "SENIOR")]


def _squeeze(x: str) -> str:
    return f"trim(regexp_replace({x}, '\\s+', ' ', 'g'))"


NAME_SUFFIX_SQL = "SELECT file_id, line_no, CASE " + " ".join(
    f"WHEN regexp_matches(owner_full_name, '(?i){p}') THEN "
    f"{_squeeze(f'''regexp_replace(regexp_replace(owner_full_name, '(?i){p}', '', 'g'), ',\\s*$', '')''')}"
    for p, _ in SUFFIXES) + f" ELSE {_squeeze('owner_full_name')} END AS name, CASE " + " ".join(
    f"WHEN regexp_matches(owner_full_name, '(?i){p}') THEN "
    f"replace(upper(regexp_extract(owner_full_name, '(?i){p}', 0)), '.', '')" for p, _ in SUFFIXES) + \
    " END AS suffix FROM leads"

LATEST_PERSON = """(SELECT full_name, street,
             arg_min(struct_pack(gender := gender, date_of_birth := date_of_birth, date_of_death := date_of_death,
                                 education := education, household_income := household_income, results := results),
                     (-epoch_us(uploaded_at), gender IS NULL, gender, results IS NULL, results, date_of_birth IS NULL, date_of_birth,
                      date_of_death IS NULL, date_of_death, education IS NULL, education, household_income IS NULL, household_income)) AS b
           FROM person_cache GROUP BY full_name, street)"""

PERSON_APPEND_SQL = f"""
WITH p AS {LATEST_PERSON}
SELECT l.file_id, l.line_no, p.b IS NOT NULL AS person_matched, p.b.gender AS gender,
       p.b.date_of_birth AS date_of_birth, p.b.date_of_death AS date_of_death, p.b.education AS education,
       p.b.household_income AS household_income, p.b.results AS results
FROM leads l LEFT JOIN p ON p.full_name = l.owner_full_name AND p.street = {_title('l.property_address')}"""

LATEST_PROPERTY = """(SELECT lower(trim(address)) AS a, lower(trim(city)) AS c, lower(trim(state)) AS s,
       zip_code AS z, is_mailing_address AS m, arg_max(api_response, (fetched_at, api_response IS NOT NULL)) AS j
     FROM property_cache GROUP BY 1, 2, 3, 4, 5)"""


def _whole(path: str, t: str) -> str:
    v = f"TRY_CAST(json_extract_string(TRY(json(j)), '{path}') AS DOUBLE)"
    return f"CASE WHEN {v} = floor({v}) THEN CAST({v} AS {t}) END"


PROPERTY_APPEND_SQL = f"""
WITH l AS (SELECT file_id, line_no,
             lower(trim(property_address)) AS pa, lower(trim(property_city)) AS pc,
             lower(trim(property_state_name_short_code)) AS ps, {zip5('property_zip_code')} AS pz,
             lower(trim(mail_street_address)) AS ma, lower(trim(mail_city)) AS mc,
             lower(trim(mail_state_name_short_code)) AS ms, {zip5('mail_zip_code')} AS mz FROM leads),
k AS (SELECT l.file_id, l.line_no, p.m IS NOT NULL AS ph, q.m IS NOT NULL AS mh,
             CASE WHEN p.m IS NOT NULL THEN p.j ELSE q.j END AS j
      FROM l LEFT JOIN {LATEST_PROPERTY} p ON p.a = l.pa AND p.c = l.pc AND p.s = l.ps AND p.z = l.pz AND NOT p.m
             LEFT JOIN {LATEST_PROPERTY} q ON q.a = l.ma AND q.c = l.mc AND q.s = l.ms AND q.z = l.mz AND q.m)
SELECT file_id, line_no, CASE WHEN ph THEN 'property' WHEN mh THEN 'mail' END AS matched_as,
       json_extract_string(TRY(json(j)), '$.use.group') AS use_group,
       {_whole('$.sale.last_price', 'BIGINT')} AS last_sale_price,
       {_whole('$.building.year_built', 'INTEGER')} AS year_built,
       {_whole('$.mortgage.amount', 'BIGINT')} AS mortgage_amount
FROM k"""

ADDRESS_RESULT_FLAGS_SQL = """
WITH c AS (SELECT full_name, street, uploaded_at, results,
             list_transform(string_split(results, ','), lambda x: trim(x)) AS codes FROM person_cache),
p AS (SELECT *, list_position(list_transform(codes, lambda x: x = 'AS03'), true) AS i_true,
             list_position(list_transform(codes, lambda x: starts_with(x, 'AE') AND x NOT IN ('AE08', 'AE09')), true)
               AS i_false,
             list_position(list_transform(codes, lambda x: x IN ('AE08', 'AE09')), true) AS i_mem
      FROM c)
SELECT full_name, street, uploaded_at,
       CASE WHEN results IS NOT NULL THEN NOT (contains(results, 'VS01') OR contains(results, 'AS12')) END
         AS currently_lives,
       CASE WHEN results IS NULL THEN NULL
            WHEN COALESCE(i_true, 0) > 0 AND (COALESCE(i_false, 0) = 0 OR i_true < i_false) THEN true
            WHEN COALESCE(i_mem, 0) > 0 AND (COALESCE(i_false, 0) = 0 OR i_mem < i_false) THEN true
            WHEN COALESCE(i_false, 0) > 0 THEN false END AS verification_failed
FROM p"""

NUMERIC = ["label", "lot_acreage", "living_area_sqft", "num_bedrooms", "num_bathrooms", "year_built", "market_price",
           "last_sale_price", "estimated_equity", "equity_percent", "householdsize"]
_PAIRS = [(a, b) for i, a in enumerate(sorted(NUMERIC)) for b in sorted(NUMERIC)[i + 1:]]

FEATURE_CORRELATIONS_SQL = "WITH r AS (SELECT CAST(inquiry = 1 AS DOUBLE) AS label, * EXCLUDE (inquiry) " \
    "FROM leads WHERE inquiry IS NOT NULL)\n" + "\nUNION ALL\n".join(
        f"SELECT '{a}' AS a, '{b}' AS b, CASE WHEN COUNT(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
        f"AND NOT isnan(corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE))) "
        f"THEN corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END AS r, "
        f"{'true' if 'label' in (a, b) else 'false'} AND COALESCE(abs(corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)))"
        f" > 0.1, false) AS selected FROM r" for a, b in _PAIRS)

CRAMERS_V_SQL = """
WITH v AS (SELECT label, feature, CASE feature WHEN 'ownrent' THEN ownrent WHEN 'maritalstatus' THEN maritalstatus
        WHEN 'householdincome' THEN householdincome WHEN 'education' THEN education WHEN 'demo_gender' THEN demo_gender
        WHEN 'lengthofresidence' THEN lengthofresidence ELSE presenceofchildren END AS value
      FROM (SELECT CAST(inquiry = 1 AS INTEGER) AS label, * FROM leads WHERE inquiry IS NOT NULL),
           (SELECT unnest(['ownrent','maritalstatus','householdincome','education','demo_gender',
                           'lengthofresidence','presenceofchildren']) AS feature)),
c AS (SELECT feature, value, label, COUNT(*) AS n FROM v WHERE value IS NOT NULL GROUP BY ALL),
vals AS (SELECT feature, value, SUM(n) AS row_n FROM c GROUP BY ALL),
labs AS (SELECT feature, label, SUM(n) AS col_n FROM c GROUP BY ALL),
g AS (SELECT vals.feature, vals.value, labs.label, row_n, col_n, COALESCE(c.n, 0) AS n
      FROM vals JOIN labs USING (feature) LEFT JOIN c USING (feature, value, label)),
t AS (SELECT *, SUM(n) OVER (PARTITION BY feature) AS total,
             COUNT(DISTINCT value) OVER (PARTITION BY feature) AS r,
             COUNT(DISTINCT label) OVER (PARTITION BY feature) AS k FROM g),
e AS (SELECT *, row_n * col_n / total AS ex, (r - 1) * (k - 1) AS dof FROM t),
x AS (SELECT feature, max(total) AS n, max(r) AS r, max(k) AS k,
             SUM(pow(CASE WHEN dof = 1 THEN greatest(0, abs(n - ex) - 0.5) ELSE abs(n - ex) END, 2) / ex) AS chi2
      FROM e GROUP BY feature)
SELECT feature,
       CASE WHEN least(k - (k - 1) * (k - 1) / (n - 1) - 1, r - (r - 1) * (r - 1) / (n - 1) - 1) > 0
            THEN sqrt(greatest(0, chi2 / n - (k - 1) * (r - 1) / (n - 1))
                      / least(k - (k - 1) * (k - 1) / (n - 1) - 1, r - (r - 1) * (r - 1) / (n - 1) - 1)) END AS v
FROM x"""

DELIVER_SCORED_FILE_SQL = f"""
WITH f AS (SELECT DISTINCT file_id FROM upload_files WHERE status >= 4)
SELECT file_id, line_no, {S} AS score,
       row_number() OVER (PARTITION BY file_id ORDER BY {S} DESC, line_no) AS pos
FROM leads WHERE file_id IN (SELECT file_id FROM f)"""

RANK_ZIPS_SQL = f"""
WITH clean AS (SELECT zip, lat, lng, state_id FROM zip_ref
               WHERE (lat IS NOT NULL OR lng IS NOT NULL) AND NOT military AND population > 1000),
loc AS (SELECT zip, lat, lng, state_id AS cluster FROM clean WHERE lat IS NOT NULL AND lng IS NOT NULL),
dens AS (SELECT zip, cnt / SUM(cnt) OVER () AS cd FROM (SELECT zip, COUNT(*) AS cnt FROM
           (SELECT {zip5('property_zip_code')} AS zip FROM leads WHERE inquiry = 1) WHERE zip IS NOT NULL
         GROUP BY zip)),
p AS (SELECT a.zip, sqrt(pow(a.lat - b.lat, 2) + pow(a.lng - b.lng, 2)) AS d, COALESCE(exp(0.1 * dens.cd), 1.0) AS w
      FROM loc a JOIN loc b ON a.cluster = b.cluster LEFT JOIN dens ON dens.zip = b.zip),
m AS (SELECT *, min(d) FILTER (WHERE d > 0) OVER (PARTITION BY zip) AS dmin FROM p),
pr AS (SELECT zip, CASE WHEN max(dmin) IS NOT NULL THEN SUM(w / CASE WHEN d = 0 THEN dmin ELSE d END) END AS prob
       FROM m GROUP BY zip),
med AS (SELECT quantile_cont(prob, 0.5) AS med FROM pr WHERE prob IS NOT NULL),
z AS (SELECT c.zip, COALESCE(pr.prob, med.med) AS prob FROM clean c LEFT JOIN pr USING (zip), med),
mm AS (SELECT min(prob) AS lo, max(prob) AS hi FROM z),
s AS (SELECT zip, CASE WHEN hi > lo THEN 0.1 + 0.85 * (prob - lo) / (hi - lo) ELSE 0.1 END AS score FROM z, mm)
SELECT zip, score, CAST(row_number() OVER (ORDER BY score DESC, zip) AS INTEGER) AS rank,
       row_number() OVER (ORDER BY score DESC, zip) <= 40 AS in_top40
FROM s"""

ROW_TEXT_TFIDF_SQL = """
WITH d AS (SELECT file_id, line_no, concat_ws(' ', owner_full_name, property_address, property_city, property_type) AS text,
                  row_number() OVER () AS doc FROM leads),
t AS (SELECT doc, file_id, line_no, unnest(regexp_extract_all(lower(text), '[\\pL\\pN_\\pM]{2,}')) AS term FROM d),
tf AS (SELECT doc, file_id, line_no, term, COUNT(*) AS tf FROM t GROUP BY ALL),
df AS (SELECT term, COUNT(*) AS df FROM tf GROUP BY term),
n AS (SELECT COUNT(*) AS n FROM d),
w AS (SELECT tf.*, tf.tf * (ln((1 + n.n) / (1 + df.df)) + 1) AS w FROM tf JOIN df USING (term), n)
SELECT file_id, line_no, term, w / sqrt(SUM(w * w) OVER (PARTITION BY doc)) AS weight FROM w"""


def _custom_price(n: str, tiers: str) -> str:
    first = f"list_sort({tiers})[1].cost"
    match = f"list_reverse(list_sort(list_filter({tiers}, lambda t: t.lo <= {n})))[1].cost"
    return (f"CASE WHEN {n} = 0 THEN CAST(0 AS DECIMAL(18,4)) WHEN {n} < 1000 THEN CAST({n} * {first} "
            f"AS DECIMAL(18,4)) ELSE CAST(round({n} * {match}, 0) AS DECIMAL(18,4)) END")


POSTPAID_INVOICES_SQL = f"""
WITH used AS (SELECT email, SUM(rows) AS used FROM {DELIVERED}
              WHERE {window('2025-06-01 00:00:00', '2025-07-01 00:00:00')} GROUP BY email),
a AS (SELECT a.email, upper(a.pricing_plan.plan) AS plan, COALESCE(a.row_credits, 0) AS credits,
             a.pricing_plan.auto_debit AS debit, COALESCE(u.used, 0) AS used,
             CASE WHEN upper(a.pricing_plan.plan) = 'CUSTOM' AND len(a.per_unit_price) > 0 THEN
               list_transform(a.per_unit_price, lambda e: struct_pack(lo := e.range[1], hi := e.range[2],
                              cost := CAST(e.cost_per_row AS DECIMAL(12,6)))) END AS own
      FROM accounts a LEFT JOIN used u USING (email)
      WHERE a.pricing_plan.plan IS NOT NULL AND upper(a.pricing_plan.plan) <> 'PAYASYOUGO'),
b AS (SELECT *, greatest(0, used - credits) AS billable,
             own IS NOT NULL OR plan IN (SELECT upper(plan) FROM price_tiers) AS has FROM a)
SELECT email, plan, CAST(used AS BIGINT) AS used, CAST(billable AS BIGINT) AS billable,
       CASE WHEN NOT has THEN NULL WHEN own IS NOT NULL THEN {_custom_price('billable', 'own')}
            ELSE {priced('billable', 'b.plan')} END AS amount,
       CASE WHEN COALESCE(debit, false) THEN 'debit' ELSE 'invoice' END AS cohort,
       CASE WHEN has THEN 'ok' ELSE 'error' END AS status
FROM b"""

QUERIES = {
    "missing_counts": MISSING_COUNTS_SQL,
    "drop_sparse_columns": DROP_SPARSE_COLUMNS_SQL,
    "state_abbrev": STATE_ABBREV_SQL,
    "clean_owner_name": CLEAN_OWNER_NAME_SQL,
    "name_suffix": NAME_SUFFIX_SQL,
    "feature_correlations": FEATURE_CORRELATIONS_SQL,
    "cramers_v": CRAMERS_V_SQL,
    "rank_zips": RANK_ZIPS_SQL,
    "row_text_tfidf": ROW_TEXT_TFIDF_SQL,
    "postpaid_invoices": POSTPAID_INVOICES_SQL,
}


def _age6(c: str) -> str:
    """Age at 2026-01-01 of a 'yyyymm' text (first six characters of c)."""
    from leadspark.operators.leads_sql import age
    return age(f"substr({c}, 1, 6)")


PERSON_LATEST = """(SELECT full_name, street,
      arg_min(struct_pack(gender := gender, date_of_birth := date_of_birth, results := results),
              (-epoch_us(uploaded_at), gender IS NULL, gender, results IS NULL, results, date_of_birth IS NULL,
               date_of_birth, date_of_death IS NULL, date_of_death, education IS NULL, education,
               household_income IS NULL, household_income)) AS b
    FROM person_cache GROUP BY full_name, street)"""


def _enriched_rows() -> str:
    from leadspark.operators.leads_sql import age, haversine
    return f"""(
SELECT l.file_id, l.line_no, {zip5('l.property_zip_code')} AS property_zip5, pz.density,
       COALESCE(trim(l.owner_full_name) = '', true) AS full_name_missing,
       {haversine('mz.lat', 'mz.lng', 'pz.lat', 'pz.lng', 6371.009)} AS dist_km,
       p.b IS NOT NULL AS person_matched, p.b.date_of_birth AS dob, p.b.results AS results,
       pa.matched_as, {age('l.dateofbirth')} AS file_age,
       CASE WHEN p.b IS NOT NULL THEN {_age6('p.b.date_of_birth')} END AS person_age
FROM leads l
LEFT JOIN zip_ref pz ON pz.zip = {zip5('l.property_zip_code')}
LEFT JOIN zip_ref mz ON mz.zip = {zip5('l.mail_zip_code')}
LEFT JOIN {PERSON_LATEST} p ON p.full_name = l.owner_full_name AND p.street = {_title('l.property_address')}
LEFT JOIN (SELECT DISTINCT file_id, line_no, matched_as FROM ({PROPERTY_APPEND_SQL})) pa
  ON pa.file_id = l.file_id AND pa.line_no = l.line_no)"""


ENRICH_LEADS_SQL = f"""
SELECT file_id, line_no, property_zip5, density, person_matched, matched_as, dist_km,
       COALESCE(file_age, person_age) AS age,
       CASE WHEN file_age IS NOT NULL THEN 'file' WHEN person_age IS NOT NULL THEN 'person' ELSE 'Unknown' END
         AS age_source
FROM {_enriched_rows()}"""

_RESULT_FLAGS = ADDRESS_RESULT_FLAGS_SQL.replace("SELECT full_name, street, uploaded_at,\n",
                                                 "SELECT DISTINCT results,\n", 1).replace(
    "SELECT full_name, street, uploaded_at, results,", "SELECT DISTINCT results,", 1)

_FLAGS = f"""(SELECT e.*, f.currently_lives, f.verification_failed FROM {_enriched_rows()} e
  LEFT JOIN ({_RESULT_FLAGS}) f ON f.results = e.results)"""

CONFIDENCE_SCORE_SQL = f"""
WITH g AS (
  SELECT file_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE full_name_missing) AS name,
         COUNT(*) FILTER (WHERE dist_km IS NULL) AS dist,
         COUNT(*) FILTER (WHERE person_matched AND {_age6('dob').replace("DATE '2026-01-01'", "DATE '2000-01-01'")}
                          IS NOT NULL) AS age,
         COUNT(*) FILTER (WHERE currently_lives = false) AS moved,
         COUNT(verification_failed) AS vn, COUNT(*) FILTER (WHERE verification_failed) AS failed
  FROM {_FLAGS} GROUP BY file_id),
p AS (SELECT file_id, 100.0 * name / n AS name_pct, 100.0 * dist / n AS dist_pct, 100.0 * age / n AS age_pct,
             CASE WHEN vn > 0 THEN 100.0 * failed / vn END AS failed_pct, 100.0 * moved / n AS moved_pct FROM g)
SELECT *, CAST(100 - CASE WHEN name_pct > 30 THEN 50 ELSE 0 END - CASE WHEN dist_pct > 30 THEN 30 ELSE 0 END
               - CASE WHEN age_pct < 40 THEN 50 ELSE 0 END - CASE WHEN COALESCE(failed_pct > 50, false) THEN 50 ELSE 0 END
               - CASE WHEN moved_pct > 50 THEN 50 ELSE 0 END AS INTEGER) AS score
FROM p"""

_VEC = ("CASE WHEN market_price IS NOT NULL AND living_area_sqft IS NOT NULL AND equity_percent IS NOT NULL "
        "THEN [market_price / 100000.0, living_area_sqft / 1000.0, equity_percent / 100.0] END")

_LOOKALIKE_SETS = f"""
sizes AS (SELECT file_id, COUNT(*) AS n, row_number() OVER (ORDER BY COUNT(*) DESC, file_id) AS rk FROM leads
          GROUP BY file_id),
te AS (SELECT file_id, line_no, {_VEC} AS v FROM leads WHERE file_id = (SELECT file_id FROM sizes WHERE rk = 1)),
tr AS (SELECT {_VEC} AS v FROM leads WHERE inquiry = 1 AND file_id = (SELECT file_id FROM sizes WHERE rk = 2)),
pairs AS (SELECT te.file_id, te.line_no, te.v AS tv,
            CASE WHEN sqrt(list_dot_product(te.v, te.v)) > 0 AND sqrt(list_dot_product(tr.v, tr.v)) > 0
                 THEN list_dot_product(te.v, tr.v) / (sqrt(list_dot_product(te.v, te.v))
                      * sqrt(list_dot_product(tr.v, tr.v))) END AS cos,
            sqrt(list_sum(list_transform(list_zip(te.v, tr.v), lambda z: pow(z[1] - z[2], 2)))) AS euc,
            list_sum(list_transform(list_zip(te.v, tr.v), lambda z: abs(z[1] - z[2]))) AS man
          FROM te, tr WHERE te.v IS NOT NULL AND tr.v IS NOT NULL),
stats AS (SELECT file_id, line_no, tv, min(cos) AS cos_min, max(cos) AS cos_max, avg(cos) AS cos_avg,
            min(euc) AS euc_min, max(euc) AS euc_max, avg(euc) AS euc_avg, min(man) AS man_min, max(man) AS man_max,
            avg(man) AS man_avg
          FROM pairs GROUP BY file_id, line_no, tv)"""

SIMILARITY_STATS_SQL = f"""
WITH {_LOOKALIKE_SETS}
SELECT s.file_id, s.line_no, s.cos_min, s.cos_max, s.cos_avg, s.euc_min, s.euc_max, s.euc_avg, s.man_min, s.man_max,
       s.man_avg
FROM te JOIN stats s ON s.file_id = te.file_id AND s.line_no = te.line_no AND s.tv = te.v"""

LOOKALIKE_SCORE_MAP_SQL = f"""
WITH {_LOOKALIKE_SETS},
r AS (SELECT te.file_id, te.line_no, s.euc_avg AS m FROM te
      JOIN stats s ON s.file_id = te.file_id AND s.line_no = te.line_no AND s.tv = te.v),
q AS (SELECT min(m) AS lo, max(m) AS hi, quantile_cont(m, 0.5) AS med FROM r)
SELECT file_id, line_no, CASE WHEN hi > lo THEN 500.0 * (m - med) / (hi - lo) + 100.0 END AS score FROM r, q"""

USAGE_METER_STREAM_SQL = f"""
SELECT email, CAST(timezone('UTC', completion_date) AS DATE) AS day, COUNT(*) AS files,
       CAST(SUM(rows) AS BIGINT) AS rows
FROM {DELIVERED} WHERE completion_date IS NOT NULL GROUP BY 1, 2"""

_FEATS = ["lengthofresidence", "demo_gender", "maritalstatus", "householdincome", "education", "householdsize"]


def _backoff_sql() -> str:
    levels = []
    for k in range(len(_FEATS), 0, -1):
        cols = _FEATS[:k]
        levels.append(f"l{k} AS (SELECT {', '.join(cols)}, COUNT(*) AS m, SUM(label) AS p FROM train "
                      f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in cols)} GROUP BY ALL)")
    joins = "\n".join(
        f"LEFT JOIN l{k} ON " + " AND ".join(f"l{k}.{c} = t.{c}" for c in _FEATS[:k]) for k in range(len(_FEATS), 0, -1))
    post = " ".join(f"WHEN l{k}.m > 0 THEN round(100.0 * l{k}.p / l{k}.m, 2)" for k in range(len(_FEATS), 0, -1))
    used = " ".join(f"WHEN l{k}.m > 0 THEN {k}" for k in range(len(_FEATS), 0, -1))
    return (f"WITH train AS (SELECT *, CAST(inquiry = 1 AS INTEGER) AS label FROM leads WHERE inquiry IS NOT NULL),\n"
            f"t AS (SELECT * FROM leads WHERE inquiry IS NULL),\n" + ",\n".join(levels) +
            ",\nall_rows AS (SELECT round(100.0 * SUM(label) / COUNT(*), 2) AS prior FROM train)\n"
            f"SELECT t.file_id, t.line_no, CASE {post} ELSE all_rows.prior END AS posterior,\n"
            f"       CAST(CASE {used} ELSE 0 END AS INTEGER) AS features_used\n"
            f"FROM t CROSS JOIN all_rows\n{joins}")


POSTERIOR_BACKOFF_SQL = _backoff_sql()

QUERIES.update({
    "similarity_stats": SIMILARITY_STATS_SQL,
    "lookalike_score_map": LOOKALIKE_SCORE_MAP_SQL,
    "usage_meter_stream": USAGE_METER_STREAM_SQL,
    "posterior_backoff": POSTERIOR_BACKOFF_SQL,
})
