"""Column mapping of uploads to the canonical lead schema.

Free-text headers are normalised (lower case, non-alphanumerics to single
spaces) and matched against ordered alias patterns per canonical column;
the first canonical column whose pattern matches wins, and only the first
header position mapped to a canonical column is used. Profiles add their
own aliases and required columns. CRM contact records are mapped the same
way, through a property -> canonical mapping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.operators.common import bounded_broadcast, norm_key
from leadspark.sources import upload_lines as U

# Canonical column -> alias pattern over the normalised header text.
# Patterns are tried in this order; the first match wins.
ALIAS_PATTERNS = [
    ("owner_first_name", r"^(owner( 1)? )?(first( name)?|fname)$|^first name$"),
    ("owner_last_name", r"^(owner( 1)? )?(last( name)?|lname|surname)$"),
    ("owner_2_first_name", r"^owner 2 first( name)?$"),
    ("owner_2_last_name", r"^owner 2 last( name)?$"),
    ("owner_full_name", r"^(owner( 1)? )?(full )?name( 1)?$|^owner full name$"),
    ("mail_street_address", r"^mail(ing)? (street|addr|address|street address)$"),
    ("mail_city", r"^mail(ing)? city$"),
    ("mail_state_name_short_code", r"^mail(ing)? (st|state)$"),
    ("mail_zip_code", r"^mail(ing)? zip( ?code| ?5)?$"),
    ("property_address", r"^(property|site|situs)( street)?( address)?$|^(property|site|situs) addr$"),
    ("property_city", r"^(property|site|situs) city$"),
    ("property_state_name_short_code", r"^(property|site|situs) (st|state)$"),
    ("property_zip_code", r"^(property|site|situs) zip( ?code| ?5)?$"),
    ("property_county", r"^(property |site |situs )?county$"),
    ("market_price", r"^(market|est|estimated)( total)? value$"),
    ("last_sale_price", r"^(last )?sale (amt|amount|price)$"),
    ("last_sale_date", r"^(last )?sale (date|dt)$"),
    ("year_built", r"^(yr |year )?built$"),
    ("do_not_mail", r"^(do not mail|dnm)( flag)?$"),
    ("phone1", r"^(phone|mobile|cell)( ?1)?$"),
    ("phone2", r"^phone ?2$"),
    ("email_address", r"^e ?mail( addr(ess)?)?$"),
    ("apn", r"^(apn|parcel( number)?)$"),
    ("lot_acreage", r"^(lot )?acre(s|age)$"),
]

# Extra aliases per industry profile, tried before the common ones.
PROFILE_PATTERNS = {
    "roofing": [("year_built", r"^(roof|home|house) (year|age)$")],
    "insurance": [("owner_full_name", r"^(insured|client)( name)?$")],
}

# Canonical columns required before scoring, per industry profile.
REQUIRED_GENERIC = ["owner_full_name", "mail_street_address", "mail_city", "mail_state_name_short_code",
                    "mail_zip_code"]
REQUIRED_BY_PROFILE = {
    "roofing": ["owner_full_name", "property_address", "property_city", "property_state_name_short_code",
                "property_zip_code"],
    "real estate": REQUIRED_GENERIC + ["property_zip_code"],
    "insurance": ["owner_full_name", "mail_zip_code"],
    "solar": ["owner_full_name", "property_address", "property_zip_code"],
}


def header_text(c) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.trim(F.regexp_replace(F.lower(x), "[^a-z0-9]+", " "))


def canonical_for(header: Column, profile: Column | None = None) -> Column:
    """Canonical column for a header (null when no alias matches)."""
    t = header_text(header)
    out = F.lit(None).cast("string")
    for name, pat in reversed(ALIAS_PATTERNS):
        out = F.when(t.rlike(pat), F.lit(name)).otherwise(out)
    if profile is not None:
        for prof, pats in PROFILE_PATTERNS.items():
            for name, pat in reversed(pats):
                out = F.when(profile.contains(prof) & t.rlike(pat), F.lit(name)).otherwise(out)
    return out


def file_profiles(uploads: DataFrame, accounts: DataFrame) -> DataFrame:
    """(file_id, profile): the owner's industry, lower-cased ('' if none)."""
    f = uploads.dropDuplicates(["file_id"]).select("file_id", "email")
    a = accounts.select("email", norm_key("industry_type").alias("profile"))
    return f.join(a, "email", "left").select("file_id", F.coalesce("profile", F.lit("")).alias("profile"))


def map_upload_columns(lines: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per file and header position: canonical column (first position wins)
    and whether the header was mapped."""
    h = U.header_positions(lines).join(profiles, "file_id", "left") \
        .withColumn("profile", F.coalesce("profile", F.lit("")))
    h = h.withColumn("_canon", F.when(F.col("kept"), canonical_for(F.col("raw_name"), F.col("profile"))))
    w = Window.partitionBy("file_id", "_canon").orderBy("position")
    first = F.when(F.col("_canon").isNotNull(), F.row_number().over(w) == 1).otherwise(F.lit(False))
    h = h.withColumn("mapped", first).withColumn("canonical", F.when(F.col("mapped"), F.col("_canon")))
    return h.select("file_id", "position", "raw_name", "column_name", "profile", "canonical", "mapped")


def mapped_cells(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """Parsed cells renamed to canonical columns (unmapped columns dropped)."""
    m = mapping.filter("mapped").select("file_id", "column_name", "canonical")
    return U.parse_cells(lines).join(m, ["file_id", "column_name"]) \
        .select("file_id", "line_no", "canonical", "value")


def required_columns_check(mapping: DataFrame) -> DataFrame:
    """Per file: canonical columns its profile requires that are missing.

    A full name is also satisfied by first and last name; a roofing file
    may supply mailing columns in place of property columns."""
    # Files without any mapped header stay, with nothing in ``have``.
    have = mapping.groupBy("file_id", "profile").agg(F.collect_set(F.when(F.col("mapped"), F.col("canonical"))).alias("have"))
    prof = F.col("profile")
    req = F.lit(REQUIRED_GENERIC)
    req = F.array(*[F.lit(c) for c in REQUIRED_GENERIC])
    for p, cols in REQUIRED_BY_PROFILE.items():
        req = F.when(prof.contains(p), F.array(*[F.lit(c) for c in cols])).otherwise(req)

    def present(c):
        alt = F.lit(False)
        if c == "owner_full_name":
            alt = F.array_contains("have", "owner_first_name") & F.array_contains("have", "owner_last_name")
        if c.startswith("property_"):
            alt = prof.contains("roofing") & F.array_contains("have", "mail_" + c[len("property_"):]
                                                              .replace("address", "street_address"))
        return F.array_contains("have", c) | alt

    names = sorted({c for cols in list(REQUIRED_BY_PROFILE.values()) + [REQUIRED_GENERIC] for c in cols})
    missing = F.filter(req, lambda c: ~F.exists(
        F.array(*[F.when(c == F.lit(n), present(n)) for n in names]), lambda v: F.coalesce(v, F.lit(False))))
    return have.select("file_id", "profile", missing.alias("missing"), (F.size(missing) == 0).alias("ok"))


def contacts_to_leads(contacts: DataFrame, mapping: dict[str, str], id_col: str = "record_id",
                      props_col: str = "properties") -> DataFrame:
    """Lead rows from CRM contact records.

    ``contacts`` has a record id and a JSON object of properties
    (``{"name": {"value": ...}}``); ``mapping`` maps CRM property names to
    canonical lead columns. Absent properties give ''.
    """
    out = [F.col(id_col)]
    for prop, canon in mapping.items():
        v = F.get_json_object(F.col(props_col), f"$.{prop}.value")
        out.append(F.coalesce(v, F.lit("")).alias(canon))
    return contacts.select(*out)
