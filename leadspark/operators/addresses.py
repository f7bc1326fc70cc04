"""Address composition and decomposition, and gender fill by first name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions import text as X

KEY = ["file_id", "line_no"]
# street, city, two-letter state and five-digit ZIP of a one-line address.
ADDRESS_PATTERN = r"^(.*?),\s*([^,]+),\s*([A-Z]{2})\s+([0-9]{5})(?:-[0-9]{4})?$"


def full_address(street, city, state, zip_code) -> Column:
    """'street, city, ST 12345' from its parts (missing and empty parts left out)."""
    filled = [F.nullif(F.trim(part), F.lit("")) for part in (street, city, F.concat_ws(" ", state, zip_code))]
    return F.concat_ws(", ", *filled)


def is_full_address(c) -> Column:
    """A two-letter upper-case word and a five-digit ZIP are both present."""
    x = F.col(c) if isinstance(c, str) else c
    return F.coalesce(x.rlike(r"\b[A-Z]{2}\b") & x.rlike(r"\b[0-9]{5}(-[0-9]{4})?\b"), F.lit(False))


def split_address(c) -> Column:
    """struct(street, city, state, zip, parsed) of a one-line address."""
    x = F.col(c) if isinstance(c, str) else c
    ok = F.coalesce(x.rlike(ADDRESS_PATTERN), F.lit(False))
    part = lambda i: F.when(ok, F.trim(F.regexp_extract(x, ADDRESS_PATTERN, i)))
    return F.struct(part(1).alias("street"), part(2).alias("city"), part(3).alias("state"), part(4).alias("zip"),
                    ok.alias("parsed"))


def address_parts(leads: DataFrame) -> DataFrame:
    """Mailing address composed from its columns (state as postal code, ZIP
    normalised), whether it is a full address, and its decomposition."""
    full = full_address(F.col("mail_street_address"), F.col("mail_city"),
                        X.state_code("mail_state_name_short_code"), X.zip5("mail_zip_code"))
    x = leads.select(*KEY, full.alias("full_address"))
    s = split_address("full_address")
    return x.select(*KEY, "full_address", is_full_address("full_address").alias("is_full_address"),
                    s["street"].alias("street"), s["city"].alias("city"), s["state"].alias("state"),
                    s["zip"].alias("zip"), s["parsed"].alias("parsed"))


def first_name_genders(persons: DataFrame) -> DataFrame:
    """(first_name, gender): majority M/F answer per upper-cased first name
    token in the person cache; names whose M and F counts tie are left out."""
    g = F.upper(F.trim("gender"))
    p = persons.filter(g.isin("M", "F")).select(
        F.upper(F.element_at(F.split(F.trim("full_name"), r"\s+"), 1)).alias("first_name"), g.alias("g"))
    c = p.groupBy("first_name").agg(F.count(F.when(F.col("g") == "M", 1)).alias("m"),
                                    F.count(F.when(F.col("g") == "F", 1)).alias("f"))
    return c.filter(F.col("m") != F.col("f")).select(
        "first_name", F.when(F.col("m") > F.col("f"), "M").otherwise("F").alias("gender"))


def normalise_gender(c) -> Column:
    x = F.upper(F.trim(F.col(c) if isinstance(c, str) else c))
    return F.when(x.isin("M", "MALE"), "M").when(x.isin("F", "FEMALE"), "F")


def gender_fill(leads: DataFrame, persons: DataFrame) -> DataFrame:
    """Owner gender from the file when it reads M/F, else from the owner's
    first name (first-name column, or the first word of the full name)."""
    names = first_name_genders(persons)
    first = F.upper(F.coalesce(F.trim("owner_first_name"),
                               F.element_at(F.split(F.trim("owner_full_name"), r"\s+"), 1)))
    l = leads.select(*KEY, normalise_gender("demo_gender").alias("_g"), first.alias("first_name"))
    j = l.join(names, "first_name", "left")
    return j.select(*KEY, F.coalesce("_g", "gender").alias("gender"),
                    F.when(F.col("_g").isNotNull(), "file").when(F.col("gender").isNotNull(), "name")
                    .alias("gender_source"))
