"""Reference SQL (DuckDB dialect) for per-lead cleaning, enrichment,
score-quality, statistics and ZIP-geography queries.

Statements read the raw tables as views named after them and state what
the matching operators return with default parameters. The baseline score
of a lead (``leadspark.functions.scores.equity_score``) is written as S.
"""


def zip5(col: str) -> str:
    """Five-digit ZIP of a raw ZIP column (junk removed, padded)."""
    x = col
    for junk in ["=", '"', ".0", ",", "$"]:
        x = f"replace({x}, '{junk}', '')"
    return f"(CASE WHEN regexp_full_match(substr({x}, 1, 5), '[0-9]{{1,5}}') THEN lpad(substr({x}, 1, 5), 5, '0') END)"


S = "COALESCE(CAST(50 + round(equity_percent, 0) AS INTEGER), 100)"
TRUE_SET = "('TRUE','True','true','1','YES','Yes','yes')"
FALSE_SET = "('FALSE','False','false','0','NO','No','no')"


def flag(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL OR {c} = '' THEN false WHEN {c} IN {TRUE_SET} THEN true "
            f"WHEN {c} IN {FALSE_SET} THEN false END")


def unknown(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} = '' OR {c} IN {TRUE_SET} OR {c} IN {FALSE_SET} THEN 0 ELSE 1 END"


def age(c: str, as_of: str = "2026-01-01") -> str:
    y, m = f"substr({c}, 1, 4)", f"substr({c}, 5)"
    return (f"(CASE WHEN regexp_full_match({y}, '[0-9]{{4}}') AND regexp_full_match({m}, '[0-9]+') "
            f"AND CAST({m} AS BIGINT) BETWEEN 1 AND 12 THEN CAST(year(DATE '{as_of}') - CAST({y} AS INTEGER) "
            f"- CASE WHEN month(DATE '{as_of}') < CAST({m} AS INTEGER) THEN 1 ELSE 0 END AS INTEGER) END)")


ZIP_NORMALISE_SQL = f"""
SELECT file_id, line_no, {zip5('mail_zip_code')} AS mail_zip5, {zip5('property_zip_code')} AS property_zip5
FROM leads"""

PARSE_FLAGS_SQL = f"""
SELECT file_id, line_no, {flag('owner_occupied')} AS owner_occupied, {flag('do_not_mail')} AS do_not_mail,
       {flag('absentee_owner')} AS absentee_owner, {flag('deceased')} AS deceased,
       CAST({unknown('owner_occupied')} + {unknown('do_not_mail')} + {unknown('absentee_owner')}
            + {unknown('deceased')} AS INTEGER) AS unknown_count
FROM leads"""

AGE_FROM_BIRTH_MONTH_SQL = f"""
SELECT file_id, line_no, {age('dateofbirth')} AS age,
       CASE WHEN {age('dateofbirth')} IS NOT NULL THEN 'file' ELSE 'Unknown' END AS age_source
FROM leads"""

DERIVE_PROPERTY_FLAGS_SQL = """
SELECT file_id, line_no,
  COALESCE(contains(lower(property_address), 'apt') OR contains(lower(property_address), 'apartment')
           OR contains(property_address, '#') OR contains(lower(property_address), 'unit'), false) AS is_apartment,
  COALESCE(contains(lower(mail_street_address), 'po box'), false) AS is_po_box,
  CASE WHEN phone1 IS NOT NULL THEN COALESCE(phone1_type = 'Mobile', false)
            OR (phone2 IS NOT NULL AND COALESCE(phone2_type = 'Mobile', false))
       ELSE phone2 IS NOT NULL END AS mobile_present,
  CAST(CASE WHEN COALESCE(trim(owner_2_first_name), '') <> '' OR COALESCE(trim(owner_2_last_name), '') <> ''
            THEN 2 ELSE 1 END AS INTEGER) AS num_owners,
  COALESCE(lower(trim(property_address)) = lower(trim(mail_street_address)), false) AS is_address_same,
  lot_acreage * 43560 AS lot_area_sqft
FROM leads"""

MODE_RELATIVE_FLAGS_SQL = """
WITH c AS (SELECT file_id, do_not_mail, COUNT(*) AS n FROM leads WHERE do_not_mail IS NOT NULL GROUP BY 1, 2),
m AS (SELECT file_id, arg_min(do_not_mail, (-n, do_not_mail)) AS file_mode FROM c GROUP BY file_id)
SELECT l.file_id, l.line_no, m.file_mode,
       CASE WHEN m.file_mode IS NULL THEN false
            ELSE m.file_mode = 'Y' OR l.do_not_mail IS DISTINCT FROM m.file_mode END AS dnm_flag
FROM leads l LEFT JOIN m USING (file_id)"""

DEDUPE_LEADS_SQL = """
SELECT DISTINCT file_id, line_no FROM (SELECT * EXCLUDE (line_no), min(line_no) AS line_no FROM leads GROUP BY ALL)"""

SCORE_ACCEPTANCE_CHECK_SQL = f"""
WITH s AS (SELECT file_id, {S} AS s FROM leads)
SELECT file_id, COUNT(*) AS rows, 100.0 * COUNT(*) FILTER (WHERE s > 100) / COUNT(*) AS share_above,
       100.0 * COUNT(*) FILTER (WHERE s > 100) / COUNT(*) BETWEEN 30 AND 75 AS good
FROM s GROUP BY file_id"""

THRESHOLD_STATS_SQL = f"""
WITH f AS (SELECT DISTINCT ON (file_id) file_id, email FROM upload_files),
t AS (SELECT f.file_id, p.threshold FROM f LEFT JOIN accounts a USING (email)
      LEFT JOIN industry_profiles p ON lower(trim(a.industry_type)) = lower(trim(p.industry))),
s AS (SELECT l.file_id, {S} AS s, CAST(COALESCE(t.threshold, 100) AS INTEGER) AS threshold
      FROM leads l LEFT JOIN t USING (file_id))
SELECT file_id, threshold, COUNT(*) AS rows, COUNT(*) FILTER (WHERE s >= threshold) AS above,
       COUNT(*) FILTER (WHERE s < threshold) AS below,
       CAST(round(100.0 * COUNT(*) FILTER (WHERE s < threshold) / COUNT(*), 0) AS INTEGER) AS pct_below
FROM s GROUP BY file_id, threshold"""

QUALITY_REPORT_SQL = f"""
WITH s AS (SELECT file_id, inquiry, {S} AS s FROM leads)
SELECT file_id, COUNT(*) AS total, 100.0 * COUNT(*) FILTER (WHERE s > 100) / COUNT(*) AS pct_above,
       COUNT(*) - COUNT(*) FILTER (WHERE s > 100) AS mailers_saved,
       0.67 * (COUNT(*) - COUNT(*) FILTER (WHERE s > 100)) AS savings,
       100.0 * COUNT(*) FILTER (WHERE s <= 100) / COUNT(*) AS pct_dnc,
       CASE WHEN COUNT(*) FILTER (WHERE inquiry = 1) > 0 THEN 100.0 * COUNT(*) FILTER (WHERE inquiry = 1 AND s > 100)
            / COUNT(*) FILTER (WHERE inquiry = 1) END AS hit_rate
FROM s GROUP BY file_id"""

CONFUSION = """
       COUNT(*) FILTER (WHERE p AND t) AS tp, COUNT(*) FILTER (WHERE p AND NOT t) AS fp,
       COUNT(*) FILTER (WHERE NOT p AND NOT t) AS tn, COUNT(*) FILTER (WHERE NOT p AND t) AS fn"""

CONFUSION_MATRIX_SQL = f"""
WITH s AS (SELECT file_id, COALESCE(50 + round(equity_percent, 0) > 100, false) AS p, inquiry = 1 AS t
           FROM leads WHERE inquiry IS NOT NULL),
g AS (SELECT file_id, {CONFUSION} FROM s GROUP BY ROLLUP (file_id))
SELECT file_id, tp, fp, tn, fn, CASE WHEN tp + fn > 0 THEN 100.0 * tp / (tp + fn) END AS recall,
       100.0 * (tp + tn) / (tp + fp + tn + fn) AS accuracy,
       (2 * CASE WHEN tp + fn > 0 THEN 100.0 * tp / (tp + fn) END + 100.0 * (tp + tn) / (tp + fp + tn + fn)) / 3
         AS weighted,
       100.0 * (tn + fn) / (tp + fp + tn + fn) AS eliminated
FROM g"""

MODEL_QUALITY_GATE_SQL = f"""
WITH s AS (SELECT COALESCE(50 + round(equity_percent, 0) > 100, false) AS p, inquiry = 1 AS t
           FROM leads WHERE inquiry IS NOT NULL),
g AS (SELECT {CONFUSION} FROM s)
SELECT CASE WHEN tp + fn > 0 THEN 100.0 * tp / (tp + fn) END AS recall,
       100.0 * (tn + fn) / (tp + fp + tn + fn) AS eliminated,
       COALESCE(100.0 * tp / (tp + fn) >= 76 AND 100.0 * (tn + fn) / (tp + fp + tn + fn) >= 51, false) AS passes
FROM g"""

BOTTOM_SHARE_LOSS_SQL = f"""
WITH s AS (SELECT {S} AS s, inquiry = 1 AS r,
                  row_number() OVER (ORDER BY {S}, file_id, line_no) AS pos
           FROM leads WHERE inquiry IS NOT NULL),
n AS (SELECT COUNT(*) AS n, COUNT(*) FILTER (WHERE r) AS r FROM s),
p AS (SELECT unnest([10, 20, 30, 40]) AS p)
SELECT CAST(p.p AS INTEGER) AS p, CAST(floor(p.p * n.n / 100) AS BIGINT) AS k,
       (SELECT COUNT(*) FROM s WHERE s.r AND s.pos <= floor(p.p * n.n / 100)) AS lost,
       CASE WHEN n.r > 0 THEN 100.0 * (SELECT COUNT(*) FROM s WHERE s.r AND s.pos <= floor(p.p * n.n / 100)) / n.r
       END AS lost_pct,
       (SELECT s.s FROM s WHERE s.pos = floor(p.p * n.n / 100)) AS cut_score
FROM p, n"""

THRESHOLD_LABEL_SQL = """
WITH p AS (SELECT file_id, line_no, COALESCE(least(1.0, greatest(0.0, equity_percent / 100)), 0.0) AS p FROM leads)
SELECT file_id, line_no, CASE WHEN p >= 0.693 THEN 'CONTACT' ELSE 'DO_NOT_CONTACT' END AS predicted,
       round(p * 100, 2) AS score
FROM p"""

EQUAL_WIDTH_SCORE_BINS_SQL = f"""
WITH s AS (SELECT file_id, {S} AS s FROM leads),
r AS (SELECT file_id, min(s) AS lo, max(s) AS hi FROM s GROUP BY file_id),
b AS (SELECT s.file_id, r.lo, r.hi,
             CAST(CASE WHEN r.hi = r.lo THEN 1 ELSE least(6, 1 + floor(6.0 * (s.s - r.lo) / (r.hi - r.lo))) END
                  AS INTEGER) AS bin
      FROM s JOIN r USING (file_id))
SELECT file_id, bin, COUNT(*) AS cnt, lo + (bin - 1) * (hi - lo) / 6.0 AS bin_lo, lo + bin * (hi - lo) / 6.0 AS bin_hi
FROM b GROUP BY file_id, bin, lo, hi"""

CLASS_SLICES_UNION_SQL = f"""
SELECT file_id, line_no, 0 AS label FROM leads WHERE inquiry IS DISTINCT FROM 1 AND {S} <= 0
UNION ALL
SELECT file_id, line_no, 1 AS label FROM leads WHERE inquiry = 1 AND {S} > 200"""

SCORE_WRITEBACK_BATCHES_SQL = f"""
WITH d AS (SELECT DISTINCT file_id, line_no, {S} AS score FROM leads),
k AS (SELECT *, CAST(floor((row_number() OVER (PARTITION BY file_id ORDER BY line_no, score) - 1) / 100) AS INTEGER)
                  AS batch FROM d)
SELECT file_id, batch, CAST(COUNT(*) AS INTEGER) AS n,
       list({{'line_no': line_no, 'score': score}} ORDER BY line_no, score) AS records
FROM k GROUP BY file_id, batch"""

ZIP_DENSITY_SQL = f"""
WITH z AS (SELECT {zip5('property_zip_code')} AS zip FROM leads WHERE inquiry = 1),
c AS (SELECT zip, COUNT(*) AS cnt FROM z WHERE zip IS NOT NULL GROUP BY zip)
SELECT zip, cnt, cnt / SUM(cnt) OVER () AS count_density FROM c"""

MEASURES = ("population, density, age_median, divorced, family_dual_income, income_household_median, "
            "home_value, education_some_college")

ZIP_DEMOGRAPHICS_APPEND_SQL = f"""
SELECT l.file_id, l.line_no, {zip5('l.property_zip_code')} AS property_zip5, {MEASURES}
FROM leads l LEFT JOIN zip_ref z ON z.zip = {zip5('l.property_zip_code')}"""


def haversine(a1, o1, a2, o2, r):
    return (f"2 * {r} * asin(least(1.0, sqrt(pow(sin((radians({a2}) - radians({a1})) / 2), 2) + "
            f"cos(radians({a1})) * cos(radians({a2})) * pow(sin((radians({o2}) - radians({o1})) / 2), 2))))")


ZIP_DISTANCE_SQL = f"""
SELECT l.file_id, l.line_no, {haversine('m.lat', 'm.lng', 'p.lat', 'p.lng', 6371.009)} AS dist_km
FROM leads l LEFT JOIN zip_ref m ON m.zip = {zip5('l.mail_zip_code')}
LEFT JOIN zip_ref p ON p.zip = {zip5('l.property_zip_code')}"""

WEATHER = """
(SELECT latitude, longitude,
        CAST(COUNT(*) FILTER (WHERE contains(t, 'hail')) AS INTEGER) AS hail_days,
        CAST(COUNT(*) FILTER (WHERE contains(t, 'storm') OR contains(t, 'thunder') OR contains(t, 'lightning'))
             AS INTEGER) AS storm_days,
        CAST(COUNT(*) FILTER (WHERE windspeed >= 20) AS INTEGER) AS wind_days
 FROM (SELECT *, lower(COALESCE(conditions, '')) || ' ' || lower(COALESCE(description, '')) AS t
       FROM weather_daily WHERE day BETWEEN DATE '2025-09-30' - INTERVAL 90 DAY AND DATE '2025-09-30')
 GROUP BY latitude, longitude)"""

WEATHER_EVENTS_SQL = f"""
SELECT l.file_id, l.line_no, COALESCE(w.hail_days, 0) AS hail_days, COALESCE(w.storm_days, 0) AS storm_days,
       COALESCE(w.wind_days, 0) AS wind_days,
       COALESCE(w.hail_days, 0) + COALESCE(w.storm_days, 0) + COALESCE(w.wind_days, 0) > 0 AS has_event
FROM leads l LEFT JOIN {WEATHER} w ON w.latitude = l.property_latitude AND w.longitude = l.property_longitude
WHERE l.property_latitude IS NOT NULL AND l.property_longitude IS NOT NULL"""

WEATHER_UPLIFT_SQL = f"""
WITH b AS (SELECT l.file_id, l.line_no,
                  COALESCE(least(100.0, greatest(0.0, l.equity_percent)), 50.0) AS base,
                  COALESCE(w.hail_days, 0) > 0 AS h, COALESCE(w.storm_days, 0) > 0 AS st,
                  COALESCE(w.wind_days, 0) > 0 AS wd
           FROM leads l LEFT JOIN {WEATHER} w
             ON w.latitude = l.property_latitude AND w.longitude = l.property_longitude),
c AS (SELECT *, least(20.0, 100 - base) AS cap FROM b),
i AS (SELECT *, least((CASE WHEN h THEN least(10.0, 0.5 * cap) ELSE 0 END)
                    + (CASE WHEN st THEN least(7.0, 0.35 * cap) ELSE 0 END)
                    + (CASE WHEN wd THEN least(5.0, 0.25 * cap) ELSE 0 END), cap) AS inc FROM c)
SELECT file_id, line_no, base, inc, least(100.0, greatest(0.0, base + inc)) AS score FROM i"""

DEMOGRAPHICS = ["ownrent", "maritalstatus", "householdincome", "education", "demo_gender", "lengthofresidence",
                "presenceofchildren"]

VALUE_PROFILE_SQL = "WITH u AS (" + "\nUNION ALL\n".join(
    f"SELECT file_id, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM leads" for c in DEMOGRAPHICS) + """),
c AS (SELECT file_id, column_name, value, COUNT(*) AS cnt FROM u GROUP BY ALL)
SELECT file_id, column_name, value, cnt, 100.0 * cnt / SUM(cnt) OVER (PARTITION BY file_id, column_name) AS pct
FROM c"""

FEATURE_COUNTS = """
WITH u AS (UNPIVOT (SELECT CAST(inquiry = 1 AS INTEGER) AS label, ownrent, maritalstatus, householdincome,
                           education, demo_gender, lengthofresidence, presenceofchildren
                    FROM leads WHERE inquiry IS NOT NULL)
           ON COLUMNS(* EXCLUDE (label)) INTO NAME feature VALUE value),
c AS (SELECT feature, value, label, COUNT(*) AS n FROM u GROUP BY ALL),
t AS (SELECT *, SUM(n) OVER (PARTITION BY feature) AS total,
             SUM(n) OVER (PARTITION BY feature, value) AS row_n,
             SUM(n) OVER (PARTITION BY feature, label) AS col_n FROM c)"""

MUTUAL_INFORMATION_SQL = FEATURE_COUNTS + """
SELECT feature, CAST(max(total) AS BIGINT) AS n,
       SUM(n / total * ln(n * total / (row_n * col_n))) AS mi
FROM t GROUP BY feature"""

CORRELATION_RATIO_SQL = FEATURE_COUNTS + """,
v AS (SELECT feature, value, SUM(n) AS nc, SUM(n * label) AS sc FROM c GROUP BY ALL),
m AS (SELECT feature, SUM(sc) / SUM(nc) AS m, SUM(nc) AS nn FROM v GROUP BY feature)
SELECT v.feature, CASE WHEN max(m.nn * m.m * (1 - m.m)) > 0
                       THEN sqrt(SUM(v.nc * pow(v.sc / v.nc - m.m, 2)) / max(m.nn * m.m * (1 - m.m)))
                       ELSE 0 END AS eta
FROM v JOIN m USING (feature) GROUP BY v.feature"""

PHI_COEFFICIENT_SQL = """
WITH s AS (SELECT presenceofchildren = 'Y' AS x, inquiry = 1 AS y FROM leads
           WHERE inquiry IS NOT NULL AND presenceofchildren IN ('Y', 'N')),
c AS (SELECT COUNT(*) AS n, CAST(COUNT(*) FILTER (WHERE x AND y) AS DOUBLE) AS a,
             CAST(COUNT(*) FILTER (WHERE x AND NOT y) AS DOUBLE) AS b,
             CAST(COUNT(*) FILTER (WHERE NOT x AND y) AS DOUBLE) AS c,
             CAST(COUNT(*) FILTER (WHERE NOT x AND NOT y) AS DOUBLE) AS d FROM s)
SELECT n, CASE WHEN (a + b) * (c + d) * (a + c) * (b + d) <> 0
               THEN (a * d - b * c) / sqrt((a + b) * (c + d) * (a + c) * (b + d)) END AS phi
FROM c"""

PREPARE_TRAINING_LABELS_SQL = """
WITH m AS (SELECT (SELECT arg_min(ownrent, (-n, ownrent)) FROM (SELECT ownrent, COUNT(*) n FROM leads
                   WHERE ownrent IS NOT NULL GROUP BY 1)) AS own_mode,
                  (SELECT arg_min(maritalstatus, (-n, maritalstatus)) FROM (SELECT maritalstatus, COUNT(*) n
                   FROM leads WHERE maritalstatus IS NOT NULL GROUP BY 1)) AS mar_mode)
SELECT file_id, line_no, CAST(COALESCE(inquiry = 1, false) AS INTEGER) AS label,
       COALESCE(market_price, 9999.0) AS market_price, COALESCE(equity_percent, 9999.0) AS equity_percent,
       COALESCE(living_area_sqft, 9999.0) AS living_area_sqft,
       COALESCE(ownrent, m.own_mode, 'Unknown') AS ownrent, COALESCE(maritalstatus, m.mar_mode, 'Unknown')
         AS maritalstatus
FROM leads, m"""

SUPPLY = f"""(SELECT zip, COUNT(*) AS supply FROM (SELECT DISTINCT file_id, line_no,
              {zip5('property_zip_code')} AS zip FROM leads) WHERE zip IS NOT NULL GROUP BY zip)"""

LEAD_AVAILABILITY_SQL = f"""
WITH o AS (SELECT order_id, lead_count, unnest(list_distinct(zip_codes)) AS zip FROM lead_orders),
a AS (SELECT o.order_id, SUM(s.supply) AS available FROM o LEFT JOIN {SUPPLY} s USING (zip) GROUP BY o.order_id)
SELECT l.order_id, CAST(COALESCE(a.available, 0) AS BIGINT) AS available,
       COALESCE(COALESCE(a.available, 0) >= l.lead_count, false) AS is_available
FROM lead_orders l LEFT JOIN a USING (order_id)"""

GREEDY_ZIP_FILL_SQL = f"""
WITH o AS (SELECT order_id, lead_count, unnest(list_distinct(zip_codes)) AS zip FROM lead_orders
           WHERE lead_count IS NOT NULL AND len(zip_codes) > 0),
j AS (SELECT o.*, z.density AS lk, COALESCE(s.supply, 0) AS supply
      FROM o LEFT JOIN zip_ref z USING (zip) LEFT JOIN {SUPPLY} s USING (zip)),
r AS (SELECT *, row_number() OVER w AS pos,
             SUM(supply) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative
      FROM j WINDOW w AS (PARTITION BY order_id ORDER BY lk DESC NULLS LAST, zip)),
t AS (SELECT * FROM r WHERE cumulative - supply < lead_count)
SELECT order_id, CAST(pos AS INTEGER) AS pos, zip, CAST(cumulative AS BIGINT) AS cumulative,
       max(cumulative) OVER (PARTITION BY order_id) >= lead_count AS met
FROM t"""

CLEAN = """(SELECT zip, lat, lng, state_id, COALESCE(city, 'Missing') AS city,
                   COALESCE(county_name, 'Missing') AS county_name, population, density, age_median,
                   income_household_median, home_value
            FROM zip_ref WHERE (lat IS NOT NULL OR lng IS NOT NULL) AND NOT military AND population > 1000)"""

CLEAN_ZIP_TABLE_SQL = f"SELECT * FROM {CLEAN}"

LOCATED = f"(SELECT zip, lat, lng, state_id AS cluster FROM {CLEAN} WHERE lat IS NOT NULL AND lng IS NOT NULL)"

CLUSTER_DISTANCES_SQL = f"""
SELECT a.cluster, a.zip AS zip_a, b.zip AS zip_b, sqrt(pow(a.lat - b.lat, 2) + pow(a.lng - b.lng, 2)) AS d
FROM {LOCATED} a JOIN {LOCATED} b ON a.cluster = b.cluster AND a.zip < b.zip"""

CONVERSION_PROBABILITY_SQL = f"""
WITH dens AS (SELECT zip, cnt / SUM(cnt) OVER () AS cd FROM (SELECT zip, COUNT(*) AS cnt FROM
                (SELECT {zip5('property_zip_code')} AS zip FROM leads WHERE inquiry = 1) WHERE zip IS NOT NULL
              GROUP BY zip)),
p AS (SELECT a.zip, a.cluster, sqrt(pow(a.lat - b.lat, 2) + pow(a.lng - b.lng, 2)) AS d,
             COALESCE(exp(0.1 * dens.cd), 1.0) AS w
      FROM {LOCATED} a JOIN {LOCATED} b ON a.cluster = b.cluster LEFT JOIN dens ON dens.zip = b.zip),
m AS (SELECT *, min(d) FILTER (WHERE d > 0) OVER (PARTITION BY zip) AS dmin FROM p)
SELECT zip, cluster, CASE WHEN max(dmin) IS NOT NULL THEN SUM(w / CASE WHEN d = 0 THEN dmin ELSE d END) END AS prob
FROM m GROUP BY zip, cluster"""

PLACE_DIMENSION_SQL = """
SELECT county_name || ', ' || state_id AS place, 'county' AS kind, list_sort(list(zip)) AS zips
FROM zip_ref WHERE county_name IS NOT NULL GROUP BY 1
UNION ALL
SELECT state_name, 'state', list_sort(list(zip)) FROM zip_ref WHERE state_name IS NOT NULL GROUP BY 1"""

NEAREST_ZIP_SQL = f"""
WITH l AS (SELECT file_id, line_no, property_latitude AS la, property_longitude AS lo FROM leads
           WHERE {zip5('property_zip_code')} IS NULL AND property_latitude IS NOT NULL
             AND property_longitude IS NOT NULL),
c AS (SELECT DISTINCT la, lo FROM l),
d AS (SELECT c.la, c.lo, z.zip, {haversine('c.la', 'c.lo', 'z.lat', 'z.lng', 3958.8)} AS miles
      FROM c, zip_ref z WHERE z.lat IS NOT NULL AND z.lng IS NOT NULL),
b AS (SELECT la, lo, arg_min(zip, (miles, zip)) AS zip, min(miles) AS miles FROM d WHERE miles <= 30 GROUP BY 1, 2)
SELECT l.file_id, l.line_no, b.zip, b.miles FROM l LEFT JOIN b USING (la, lo)"""

ZIP_FROM_COUNTY_SQL = f"""
WITH l AS (SELECT file_id, line_no, lower(trim(property_county)) AS c,
                  lower(trim(property_state_name_short_code)) AS s FROM leads
           WHERE {zip5('property_zip_code')} IS NULL AND property_county IS NOT NULL
             AND property_state_name_short_code IS NOT NULL)
SELECT l.file_id, l.line_no,
       (SELECT min(zip) FROM zip_ref z WHERE contains(lower(trim(z.county_name)), l.c)
          AND contains(lower(trim(z.state_id)), l.s)) AS zip
FROM l"""

STALE_CACHE_WORKLIST_SQL = f"""
WITH k AS (SELECT DISTINCT lower(trim(property_address)) AS address, lower(trim(property_city)) AS city,
                  lower(trim(property_state_name_short_code)) AS state, {zip5('property_zip_code')} AS zip
           FROM leads),
k2 AS (SELECT * FROM k WHERE address IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL AND zip IS NOT NULL),
c AS (SELECT lower(trim(address)) AS address, lower(trim(city)) AS city, lower(trim(state)) AS state,
             zip_code AS zip, arg_max(api_response, (fetched_at, api_response IS NOT NULL)) AS j, true AS hit
      FROM property_cache WHERE NOT is_mailing_address GROUP BY 1, 2, 3, 4),
r AS (SELECT k2.*, CASE WHEN c.hit IS NULL THEN 'missing'
                        WHEN c.j IS NULL OR TRY(json(c.j)) IS NULL
                          OR json_extract(TRY(json(c.j)), '$.use.code') IS NULL
                          OR json_type(json_extract(TRY(json(c.j)), '$.use.code')) = 'NULL'
                          OR json_extract(TRY(json(c.j)), '$.sale.last_price') IS NULL
                          OR json_type(json_extract(TRY(json(c.j)), '$.sale.last_price')) = 'NULL'
                          OR json_extract(TRY(json(c.j)), '$.building.year_built') IS NULL
                          OR json_type(json_extract(TRY(json(c.j)), '$.building.year_built')) = 'NULL'
                        THEN 'incomplete' END AS reason
      FROM k2 LEFT JOIN c USING (address, city, state, zip))
SELECT * FROM r WHERE reason IS NOT NULL"""

GAP_FILL_PROPERTY_ZIP_SQL = f"""
WITH d AS (SELECT file_id, line_no, max({zip5('property_zip_code')}) AS zip FROM leads GROUP BY 1, 2),
n AS (SELECT *, last_value(CASE WHEN zip IS NOT NULL THEN line_no END IGNORE NULLS) OVER w1 AS pl,
             last_value(zip IGNORE NULLS) OVER w1 AS pz,
             first_value(CASE WHEN zip IS NOT NULL THEN line_no END IGNORE NULLS) OVER w2 AS nl,
             first_value(zip IGNORE NULLS) OVER w2 AS nz
      FROM d WINDOW w1 AS (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                    w2 AS (PARTITION BY file_id ORDER BY line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING))
SELECT file_id, line_no,
       COALESCE(zip, CASE WHEN pl IS NULL THEN nz WHEN nl IS NULL THEN pz
                          WHEN line_no - pl <= nl - line_no THEN pz ELSE nz END) AS zip,
       zip IS NULL AND COALESCE(pz, nz) IS NOT NULL AS filled
FROM n"""

FILE_PREVIEW_SQL = """
SELECT file_id, line_no, line FROM upload_lines WHERE line_no = 0
UNION ALL
SELECT file_id, line_no, line FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS r
                                    FROM upload_lines WHERE line_no > 0) WHERE r <= 4"""

LEAD_CRITERIA_SQL = f"""
WITH f AS (SELECT DISTINCT file_id FROM leads),
a AS (SELECT file_id, quantile_cont(CAST({age('dateofbirth')} AS DOUBLE), [0.25, 0.75]) AS q FROM leads
      WHERE {age('dateofbirth')} IS NOT NULL GROUP BY file_id),
top AS (SELECT file_id, col, list(v ORDER BY n DESC, v) AS vals FROM (
          SELECT file_id, 'g' AS col, demo_gender AS v, COUNT(*) AS n FROM leads WHERE demo_gender IS NOT NULL GROUP BY 1, 2, 3
          UNION ALL SELECT file_id, 'e', education, COUNT(*) FROM leads WHERE education IS NOT NULL GROUP BY 1, 2, 3
          UNION ALL SELECT file_id, 'i', householdincome, COUNT(*) FROM leads WHERE householdincome IS NOT NULL
          GROUP BY 1, 2, 3) GROUP BY 1, 2)
SELECT f.file_id, a.q[1] AS age_q1, a.q[2] AS age_q3,
       COALESCE((SELECT vals[1:2] FROM top WHERE top.file_id = f.file_id AND col = 'g'), []) AS genders,
       COALESCE((SELECT vals[1:3] FROM top WHERE top.file_id = f.file_id AND col = 'e'), []) AS education,
       COALESCE((SELECT vals[1:5] FROM top WHERE top.file_id = f.file_id AND col = 'i'), []) AS incomes
FROM f LEFT JOIN a USING (file_id)"""

QUARTILE_SCORE_SQL = """
WITH test AS (SELECT * FROM leads WHERE inquiry IS NULL), train AS (SELECT * FROM leads WHERE inquiry = 1),
q AS (SELECT (SELECT quantile_cont(market_price, 0.25) FROM test) AS q1a,
             (SELECT quantile_cont(market_price, 0.75) FROM train) AS q3a,
             (SELECT min(market_price) FROM train) AS loa, (SELECT max(market_price) FROM train) AS hia,
             (SELECT quantile_cont(equity_percent, 0.25) FROM test) AS q1b,
             (SELECT quantile_cont(equity_percent, 0.75) FROM train) AS q3b,
             (SELECT min(equity_percent) FROM train) AS lob, (SELECT max(equity_percent) FROM train) AS hib,
             (SELECT quantile_cont(living_area_sqft, 0.25) FROM test) AS q1c,
             (SELECT quantile_cont(living_area_sqft, 0.75) FROM train) AS q3c,
             (SELECT min(living_area_sqft) FROM train) AS loc, (SELECT max(living_area_sqft) FROM train) AS hic)
SELECT file_id, line_no, CAST(
  COALESCE((CASE WHEN market_price BETWEEN q1a AND q3a THEN 30 ELSE 0 END)
         + (CASE WHEN market_price > loa AND market_price < q1a THEN 20 ELSE 0 END)
         + (CASE WHEN market_price > q3a AND market_price <= hia THEN 20 ELSE 0 END)
         + (CASE WHEN market_price > hia THEN 10 ELSE 0 END), 0)
+ COALESCE((CASE WHEN equity_percent BETWEEN q1b AND q3b THEN 30 ELSE 0 END)
         + (CASE WHEN equity_percent > lob AND equity_percent < q1b THEN 20 ELSE 0 END)
         + (CASE WHEN equity_percent > q3b AND equity_percent <= hib THEN 20 ELSE 0 END)
         + (CASE WHEN equity_percent > hib THEN 10 ELSE 0 END), 0)
+ COALESCE((CASE WHEN living_area_sqft BETWEEN q1c AND q3c THEN 30 ELSE 0 END)
         + (CASE WHEN living_area_sqft > loc AND living_area_sqft < q1c THEN 20 ELSE 0 END)
         + (CASE WHEN living_area_sqft > q3c AND living_area_sqft <= hic THEN 20 ELSE 0 END)
         + (CASE WHEN living_area_sqft > hic THEN 10 ELSE 0 END), 0) AS INTEGER) AS score
FROM test, q"""

QUERIES = {
    "zip_normalise": ZIP_NORMALISE_SQL,
    "parse_flags": PARSE_FLAGS_SQL,
    "age_from_birth_month": AGE_FROM_BIRTH_MONTH_SQL,
    "derive_property_flags": DERIVE_PROPERTY_FLAGS_SQL,
    "mode_relative_flags": MODE_RELATIVE_FLAGS_SQL,
    "dedupe_leads": DEDUPE_LEADS_SQL,
    "zip_density": ZIP_DENSITY_SQL,
    "value_profile": VALUE_PROFILE_SQL,
    "mutual_information": MUTUAL_INFORMATION_SQL,
    "correlation_ratio": CORRELATION_RATIO_SQL,
    "phi_coefficient": PHI_COEFFICIENT_SQL,
    "prepare_training_labels": PREPARE_TRAINING_LABELS_SQL,
    "lead_availability": LEAD_AVAILABILITY_SQL,
    "greedy_zip_fill": GREEDY_ZIP_FILL_SQL,
    "clean_zip_table": CLEAN_ZIP_TABLE_SQL,
    "cluster_distances": CLUSTER_DISTANCES_SQL,
    "conversion_probability": CONVERSION_PROBABILITY_SQL,
    "place_dimension": PLACE_DIMENSION_SQL,
    "file_preview": FILE_PREVIEW_SQL,
    "lead_criteria": LEAD_CRITERIA_SQL,
    "quartile_score": QUARTILE_SCORE_SQL,
}
