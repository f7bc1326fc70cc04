"""Who owns what: leads of the same owner, and each account's master list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions import text as X
from leadspark.operators.components import linked_groups
from leadspark.sources.upload_lines import strip

KEY = ["file_id", "line_no"]


def one_line(c: str) -> Column:
    """Lower-case text without outer white space, inner runs as one space; null if blank."""
    return F.nullif(F.lower(F.regexp_replace(strip(c), r"\s+", " ")), F.lit(""))


def contact_values(leads: DataFrame) -> DataFrame:
    """(lead, value): each ten-digit phone number, e-mail address and named
    mailing address of a lead."""
    digits = lambda c: F.regexp_replace(c, "[^0-9]", "")
    phone = lambda c: F.when(F.length(digits(c)) == 10, F.concat(F.lit("phone\n"), digits(c)))
    mail = F.concat(F.lit("mail\n"), F.nullif(F.lower(strip("email_address")), F.lit("")))
    # concat gives null if any part is null.
    place = F.concat(F.lit("place\n"), one_line("owner_full_name"), F.lit("\n"), one_line("mail_street_address"),
                     F.lit("\n"), X.zip5("mail_zip_code"))
    values = F.array_compact(F.array(phone("phone1"), phone("phone2"), mail, place))
    return leads.select(F.struct(*KEY).alias("lead"), F.explode(values).alias("value")).distinct()


def owner_identity_groups(leads: DataFrame) -> DataFrame:
    """Every lead with the smallest lead of its owner and the owner's number of
    leads. Leads that share a phone number, an e-mail address or a named mailing
    address have one owner, over any number of steps."""
    values = contact_values(leads)
    first = values.groupBy("value").agg(F.min("lead").alias("other"))
    groups = linked_groups(values.join(first, "value").select(F.col("lead").alias("node"), "other"))
    rows = leads.select(F.struct(*KEY).alias("node")).distinct().join(groups, "node", "left") \
        .select("node", F.coalesce("root", "node").alias("root"))
    sizes = rows.groupBy("root").agg(F.count(F.lit(1)).alias("leads"))
    return rows.join(sizes, "root").select("node.*", F.col("root.file_id").alias("owner_file_id"),
                                           F.col("root.line_no").alias("owner_line_no"), "leads")


MASTER_FIELDS = ["owner_full_name", "phone1", "email_address", "market_price", "do_not_mail"]


def account_lead_master(leads: DataFrame, uploads: DataFrame) -> DataFrame:
    """One record per account and property with the newest known value of each
    field, which may come from different uploads."""
    files = uploads.select("file_id", "email", "upload_date").distinct()
    l = leads.select(*KEY, one_line("property_address").alias("address"), X.zip5("property_zip_code").alias("zip5"),
                     *MASTER_FIELDS).filter(F.col("address").isNotNull() & F.col("zip5").isNotNull()).join(files, "file_id")

    def latest(field: str) -> Column:
        known = ~F.isnan(field) if field == "market_price" else strip(field) != ""
        row = F.struct("upload_date", "file_id", "line_no", F.col(field).alias("value"))
        return F.max(F.when(F.col(field).isNotNull() & known, row))["value"].alias(field)

    return l.groupBy("email", "address", "zip5").agg(
        *[latest(f) for f in MASTER_FIELDS], F.count_distinct("file_id").alias("files"),
        F.min("upload_date").alias("first_seen"), F.max("upload_date").alias("last_seen"))
