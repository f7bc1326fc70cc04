"""Reference SQL (DuckDB dialect) of import, look-up merge and search jobs."""

from leadspark.operators.leads_sql import zip5

SPACE = "E' \\t\\r\\n\\x0b\\x0c'"

INSURANCE_LEAD_PREP_SQL = f"""
WITH named AS (
  SELECT *, trim(owner_first_name, {SPACE}) AS f, trim(owner_last_name, {SPACE}) AS l,
         try_cast(left(dateofbirth, 4) AS INTEGER) AS y, try_cast(substr(dateofbirth, 5) AS INTEGER) AS m
  FROM leads),
aged AS (SELECT *, CASE WHEN m BETWEEN 1 AND 12 THEN 2026 - y - CASE WHEN m > 1 THEN 1 ELSE 0 END END AS age FROM named)
SELECT file_id, line_no,
       CASE WHEN f <> '' AND l <> '' THEN f || ' ' || l ELSE owner_full_name END AS full_name,
       CASE WHEN trim(mail_street_address, {SPACE}) <> '' AND upper(mail_street_address) <> 'NULL'
            THEN mail_street_address ELSE coalesce(property_address, '') END AS street,
       {zip5('mail_zip_code')} AS zip,
       nullif(regexp_extract(email_address, '[A-Za-z0-9_.+-]+@[A-Za-z0-9.-]+\\.[A-Za-z0-9-]+'), '') AS email,
       CASE WHEN age >= 0 THEN ln(1 + age) END AS age_log
FROM aged"""

MERGE_PROPERTY_LOOKUPS_SQL = f"""
WITH rows AS (
  SELECT lower(trim(address, {SPACE})) AS address, lower(trim(city, {SPACE})) AS city,
         lower(trim(state, {SPACE})) AS state, zip_code, is_mailing_address, fetched_at, api_response
  FROM property_cache),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY address, city, state, zip_code, is_mailing_address
                               ORDER BY fetched_at DESC, api_response ASC NULLS LAST) AS r
  FROM rows),
counts AS (
  SELECT address, city, state, zip_code, is_mailing_address, count(DISTINCT fetched_at) AS answers
  FROM rows GROUP BY ALL)
SELECT r.address, r.city, r.state, r.zip_code, r.is_mailing_address, r.fetched_at, r.api_response, c.answers
FROM ranked r JOIN counts c
  ON r.address IS NOT DISTINCT FROM c.address AND r.city IS NOT DISTINCT FROM c.city
 AND r.state IS NOT DISTINCT FROM c.state AND r.zip_code IS NOT DISTINCT FROM c.zip_code
 AND r.is_mailing_address IS NOT DISTINCT FROM c.is_mailing_address
WHERE r.r = 1"""

LEDGER_SEARCH_SQL = """
WITH found AS (SELECT DISTINCT ON (file_id) * FROM upload_files WHERE status IS DISTINCT FROM 7)
SELECT row_number() OVER (ORDER BY upload_date DESC NULLS LAST, file_id) AS pos, file_id, email, filename,
       upload_date, status, record_count, count(*) OVER () AS total
FROM found"""

QUERIES = {
}
