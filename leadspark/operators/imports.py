"""Imports and completion of lead rows: API payloads, uploads with a mapping
chosen by the customer, files combined per account, columns that an upload
gives only indirectly, and the merge of fetched property answers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions import text as X
from leadspark.functions.dates import age_from_yyyymm
from leadspark.functions.fields import find_email, log_age
from leadspark.sources import upload_lines as U

KEY = ["file_id", "line_no"]
SQFT_PER_ACRE = 43560
#: A file whose mean lot area is below this gives its areas in acres.
ACRES_BELOW = 100


def payload_cells(payloads: DataFrame) -> DataFrame:
    """Cells of leads that arrive as JSON lists of lists (``file_id``,
    ``payload``), the first list being the header.

    One row per later list and header position. Values stay as sent; a missing
    element is null, elements beyond the header are ignored. A payload that is
    null, no such JSON or only a header gives no rows.
    """
    lists = payloads.select("file_id", F.from_json("payload", "array<array<string>>").alias("lists"))
    rows = lists.select("file_id", F.get("lists", F.lit(0)).alias("header"),
                        F.posexplode("lists").alias("row_no", "fields")).filter("row_no > 0")
    cells = F.transform("header", lambda name, at: F.struct(
        at.cast("int").alias("position"), name.alias("column_name"), F.get("fields", at).alias("value")))
    return rows.select("file_id", F.col("row_no").cast("bigint"), F.inline(cells))


def combine_account_uploads(lines: DataFrame, uploads: DataFrame) -> DataFrame:
    """Cells of all uploads of an account, in the columns that every one of
    its files has. Files without a header or an owner are left out."""
    owners = uploads.select("file_id", "email").dropDuplicates(["file_id"])
    named = U.header_positions(lines).filter("kept").select("file_id", "column_name").join(owners, "file_id")
    files = lines.filter("line_no = 0").select("file_id").join(owners, "file_id")
    files = files.groupBy("email").agg(F.count_distinct("file_id").alias("_files"))
    common = named.groupBy("email", "column_name").agg(F.count(F.lit(1)).alias("_in")).join(files, "email") \
        .filter("_in = _files").select("email", "column_name")
    wanted = named.join(common, ["email", "column_name"])
    return U.parse_cells(lines).join(wanted, ["file_id", "column_name"]) \
        .select("email", "file_id", "line_no", "column_name", "value")


#: Columns of an import with a customer's mapping, in output order.
IMPORT_COLUMNS = ["owner_full_name", "owner_first_name", "owner_last_name", "mail_street_address", "mail_city",
                  "mail_state_name_short_code", "mail_zip_code"]


def import_with_mapping(lines: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Kept upload lines as lead rows, by a mapping header text -> column.

    Headers match exactly; the first header mapped to a column fills it. A
    missing full name is joined from first and last name if no header gives
    full names, and is 'UNKNOWN' when nothing is left. ``missing_columns``
    lists the mailing columns that no header of the file is mapped to.
    """
    def place(column: str) -> Column:
        """Position (from 0) of the column's header in the file, else null."""
        texts = [header for header, to in mapping.items() if to == column]
        found = F.array_position(F.transform("hdr", lambda h: h.isin(texts)), True)
        return F.when(found > 0, found - 1).cast("int")

    # Places are worked out once per file, before its lines are joined.
    places = U.headers(lines).select("file_id", F.struct(*[place(c).alias(c) for c in IMPORT_COLUMNS]).alias("at"))
    kept = U.classify_lines(lines).filter("reason IS NULL").select(*KEY, "fields").join(places, "file_id")
    cells = {c: F.nullif(U.strip(F.get("fields", F.col("at")[c])), F.lit("")) for c in IMPORT_COLUMNS}
    rows = kept.select(*KEY, "at", *[v.alias(c) for c, v in cells.items()])
    joined = F.nullif(F.concat_ws(" ", "owner_first_name", "owner_last_name"), F.lit(""))
    full = F.when(F.col("at.owner_full_name").isNull(), joined).otherwise(F.col("owner_full_name"))
    mail = [c for c in IMPORT_COLUMNS if c.startswith("mail_")]
    missing = F.array_compact(F.array(*[F.when(F.col("at")[c].isNull(), F.lit(c)) for c in mail]))
    return rows.withColumns({
        "owner_full_name": F.coalesce(full, F.lit("UNKNOWN")),
        "mail_state_name_short_code": X.state_code("mail_state_name_short_code"),
        "missing_columns": missing}).drop("at")


def complete_lead_columns(rows: DataFrame) -> DataFrame:
    """City and state from a joint ``city_state``, and square feet from a
    ``lot_area`` whose unit the file doesn't state (missing areas count as 0)."""
    words = F.filter(F.split("city_state", "\\s+"), lambda w: w != "")
    area = F.coalesce(F.nanvl("lot_area", F.lit(0.0)), F.lit(0.0))
    rows = rows.select(*KEY, words.alias("words"), area.alias("area"))
    unit = rows.groupBy("file_id").agg((F.avg("area") < ACRES_BELOW).alias("acres"))
    city = F.when(F.size("words") > 1, F.array_join(F.slice("words", 1, F.size("words") - 1), " "))
    return rows.join(unit, "file_id").select(
        *KEY, city.alias("mail_city"), F.try_element_at("words", F.lit(-1)).alias("mail_state"),
        F.when(F.col("acres"), F.col("area") * SQFT_PER_ACRE).otherwise(F.col("area")).alias("lot_area_sqft"))


def insurance_lead_prep(leads: DataFrame, as_of="2026-01-01") -> DataFrame:
    """Inputs of the insurance model: one name, one street line, a clean ZIP
    and e-mail address, and the logarithm of the owner's age."""
    first, last = U.strip("owner_first_name"), U.strip("owner_last_name")
    street = F.col("mail_street_address")
    return leads.select(
        *KEY,
        F.when((first != "") & (last != ""), F.concat_ws(" ", first, last))
        .otherwise(F.col("owner_full_name")).alias("full_name"),
        F.when((U.strip(street) != "") & (F.upper(street) != "NULL"), street)
        .otherwise(F.coalesce("property_address", F.lit(""))).alias("street"),
        X.zip5("mail_zip_code").alias("zip"), find_email("email_address").alias("email"),
        log_age(age_from_yyyymm("dateofbirth", as_of)).alias("age_log"))


def merge_property_lookups(answers: DataFrame) -> DataFrame:
    """The newest answer of every property look-up, and how many there were.

    Addresses are compared without outer white space and case. Of several
    answers with the newest time the smallest text stays, a null one last.
    Both steps combine within tasks, so an address looked up very often is
    never gathered.
    """
    place = [F.lower(U.strip(c)).alias(c) for c in ("address", "city", "state")]
    key = ["address", "city", "state", "zip_code", "is_mailing_address"]
    rows = answers.select(*place, "zip_code", "is_mailing_address", "fetched_at", "api_response")
    per_time = rows.groupBy(*key, "fetched_at").agg(F.min("api_response").alias("api_response"))
    newest = F.max(F.struct("fetched_at", "api_response")).alias("newest")
    return per_time.groupBy(*key).agg(newest, F.count("fetched_at").alias("answers")) \
        .select(*key, "newest.fetched_at", "newest.api_response", "answers")
