"""Facts appended from cached answers of outside services and registries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions import text as X
from leadspark.functions.dates import age_from_yyyymm
from leadspark.operators.common import bounded_broadcast
from leadspark.operators.enrich import latest_person
from leadspark.sources.upload_lines import strip

KEY = ["file_id", "line_no"]

# Words of an owner name that tell a company, trust or public body.
ORGANISATION_WORDS = """
LLC LTD INC FAMILY CHURCH TRUST TRUSTEE TRUSTEES ASSET VENTURES ESTATE EST MORTGAGE EQUITY HOLDINGS GOVERNMENT
IRRIGATION WATER MUNICIPALITY CITY STATE STATES AMERICA USA SCHOOL UNIVERSITY COUNTY DISTRICT POWER LIGHT BANK TITLE
ESCROW ASSOCIATION HOME GAS CORPORATION CORP GOVT TOWN INSTITUTE WAL-MART WALMART DEPARTMENT DEPT.
""".split()
# Lengths of the letter groups by which company names are indexed.
LONG_GROUP, SHORT_GROUP = 8, 3


def newest(rows: DataFrame, keys: list[str], fields: list[str], when: str = "fetched_at") -> DataFrame:
    """One row per key with the ``fields`` of its latest answer; ties go to the
    smallest fields in their order, nulls last."""
    ties = [x for f in fields for x in (F.col(f).isNull().alias(f"{f}_null"), F.col(f))]
    best = rows.groupBy(*keys).agg(F.min(F.struct((-F.unix_micros(when)).alias("age_rank"), *ties)).alias("best"))
    return best.select(*keys, *[F.col(f"best.{f}").alias(f) for f in fields])


# ------------------------------------------------------------ businesses

def _groups(name: str, size: int) -> Column:
    """Distinct runs of ``size`` characters in a text; none if it is shorter."""
    starts = F.when(F.length(name) >= size, F.sequence(F.lit(1), F.length(name) - size + 1)) \
        .otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substr(F.col(name), i, F.lit(size))))


def names_within(owners: DataFrame, companies: DataFrame) -> DataFrame:
    """(owner, business_id): the smallest id of all companies whose name
    contains the owner's name of three or more characters.

    A company that contains the name contains each of its letter groups, so it
    is enough to look where the name's rarest group occurs.
    """
    known = companies.groupBy("company").agg(F.min("business_id").alias("business_id"))
    index = known.select("company", "business_id",
                         F.explode(F.concat(_groups("company", LONG_GROUP), _groups("company", SHORT_GROUP))).alias("part"))
    spread = index.groupBy("part").agg(F.count(F.lit(1)).alias("companies"))
    size = F.length("owner") >= LONG_GROUP
    parts = owners.select("owner", F.explode(
        F.when(size, _groups("owner", LONG_GROUP)).otherwise(_groups("owner", SHORT_GROUP))).alias("part"))
    # A group that no company has rules the name out; it counts as the rarest.
    rarest = parts.join(spread, "part", "left").groupBy("owner").agg(
        F.min(F.struct(F.coalesce("companies", F.lit(0)).alias("companies"), "part"))["part"].alias("part"))
    return rarest.join(index, "part").filter(F.col("company").contains(F.col("owner"))) \
        .groupBy("owner").agg(F.min("business_id").alias("business_id"))


def business_append(leads: DataFrame, registry: DataFrame) -> DataFrame:
    """Size estimates of the registered company, trust or public body whose
    name contains the owner's; nulls for people and unknown names."""
    l = leads.select(*KEY, F.upper("owner_full_name").alias("owner"))
    owners = l.filter(F.arrays_overlap(F.split("owner", " "), F.array(*[F.lit(w) for w in ORGANISATION_WORDS]))) \
        .select("owner").distinct()
    found = names_within(owners, registry.select(F.upper("company_name").alias("company"), "business_id"))
    facts = found.join(registry.select("business_id", "employees_estimate", "sales_estimate"), "business_id")
    return l.join(facts, "owner", "left").select(*KEY, "business_id", "employees_estimate", "sales_estimate")


# ------------------------------------------------------------- buildings

def building_facts(answer) -> list[Column]:
    """Roof and solar finance facts of a parsed building answer."""
    get = F.try_variant_get
    roofs = get(answer, "$.solarPotential.roofSegmentStats", "array<variant>")
    analyses = get(answer, "$.solarPotential.financialAnalyses", "array<variant>")
    default = F.get(F.filter(analyses, lambda a: get(a, "$.defaultBill", "boolean")), F.lit(0))
    units = lambda name: get(default, f"$.financialDetails.{name}.units", "string").try_cast("bigint")
    return [get(answer, "$.solarPotential.maxArrayPanelsCount", "bigint").alias("panels"),
            get(answer, "$.solarPotential.maxSunshineHoursPerYear", "double").alias("sunshine_hours"),
            F.when(answer.isNotNull(), F.coalesce(F.size(roofs), F.lit(0))).alias("roof_segments"),
            units("remainingLifetimeUtilityBill").alias("utility_bill"),
            units("federalIncentive").alias("federal_incentive"),
            get(default, "$.financialDetails.solarPercentage", "double").alias("solar_percentage"),
            get(default, "$.cashPurchaseSavings.paybackYears", "double").alias("payback_years")]


def building_insights_append(leads: DataFrame, services: DataFrame) -> DataFrame:
    """Solar facts of the building at a lead's coordinates, or why there are none."""
    at = ["latitude", "longitude"]
    known = services.filter((F.col("source") == "building") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    answers = newest(known, at, ["api_response"]).withColumn("parsed", F.try_parse_json("api_response"))
    is_object = F.schema_of_variant("parsed").startswith("OBJECT")
    answers = answers.withColumn("answer", F.when(is_object, F.col("parsed")))
    facts = answers.select(*at, F.col("answer").isNotNull().alias("readable"), *building_facts(F.col("answer")))
    l = leads.select(*KEY, F.col("property_latitude").alias("latitude"), F.col("property_longitude").alias("longitude"))
    error = (F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), "no coordinates")
             .when(F.col("readable").isNull(), "not found").when(~F.col("readable"), "bad answer"))
    return l.join(facts, at, "left").select(*KEY, error.alias("insights_error"),
                                            *[c for c in facts.columns if c not in (*at, "readable")])


# ------------------------------------------------------------ owner ages

def first_name() -> Column:
    """First word of the owner's first name, else of the full name or, in
    'LAST, FIRST' order, of what follows its comma."""
    full = F.coalesce(F.get(F.split("owner_full_name", ","), F.lit(1)), F.col("owner_full_name"))
    name = F.coalesce(F.nullif(strip("owner_first_name"), F.lit("")), strip(full))
    return F.nullif(F.element_at(F.split(name, r"\s+"), 1), F.lit(""))


def owner_age_append(leads: DataFrame, uploads: DataFrame, accounts: DataFrame, persons: DataFrame,
                     services: DataFrame, as_of="2026-01-01") -> DataFrame:
    """Owner age from the cached person, for insurers then from the match
    service, else the average age of the first name; ``age_source`` names it."""
    insurers = accounts.filter(F.lower(strip("industry_type")) == "insurance").select("email")
    insured = uploads.select("file_id", "email").join(insurers, "email", "left_semi") \
        .select("file_id").distinct().withColumn("insured", F.lit(True))
    aged = services.filter(F.col("age").isNotNull())
    person = latest_person(persons).select(F.col("full_name").alias("owner_full_name"), "street",
                                           age_from_yyyymm(F.substring("date_of_birth", 1, 6), as_of).alias("person_age"))
    whom = ["first_name", "last_name", "address", "zip_code"]
    matched = newest(aged.filter(F.col("source") == "match_service"), whom, ["age"]).withColumnRenamed("age", "match_age")
    named = newest(aged.filter(F.col("source") == "first_name"), ["first_name"], ["age"]).withColumnRenamed("age", "name_age")
    l = leads.select(*KEY, "owner_full_name", X.title_case("property_address").alias("street"),
                     first_name().alias("first_name"), F.col("owner_last_name").alias("last_name"),
                     F.lower(strip("mail_street_address")).alias("address"), X.zip5("mail_zip_code").alias("zip_code"))
    j = l.join(person, ["owner_full_name", "street"], "left").join(bounded_broadcast(insured), "file_id", "left") \
        .join(matched, whom, "left").join(named, "first_name", "left")
    match_age = F.when(F.col("insured"), F.col("match_age"))
    source = (F.when(F.col("person_age").isNotNull(), "person").when(match_age.isNotNull(), "match_service")
              .when(F.col("name_age").isNotNull(), "first_name").otherwise("Unknown"))
    return j.select(*KEY, F.coalesce("person_age", match_age, "name_age").cast("int").alias("age"),
                    source.alias("age_source"))


# ----------------------------------------------------------- CRM contacts

PERSON_FACTS = ["date_of_birth", "gender", "education", "household_income"]


def crm_contact_enrichment(contacts: DataFrame, services: DataFrame) -> DataFrame:
    """The latest export of every contact with the person facts known for its
    e-mail address; a missing phone number is filled from them."""
    key = ["email", "platform", "record_id"]
    value = lambda name: F.coalesce(F.try_variant_get("parsed", f"$.{name}.value", "string"), F.lit(""))
    c = newest(contacts, key, ["properties"], when="exported_at").withColumn("parsed", F.try_parse_json("properties")) \
        .select(*key, value("firstname").alias("first_name"), value("lastname").alias("last_name"),
                value("email").alias("contact_email"), value("phone").alias("phone"))
    address = lambda name: F.nullif(F.lower(strip(name)), F.lit(""))
    known = services.filter(F.col("source") == "email").withColumn("address", address("email_address")) \
        .filter(F.col("address").isNotNull())
    facts = newest(known, ["address"], [*PERSON_FACTS, "phone_number"]).withColumn("matched", F.lit(True))
    j = c.withColumn("address", address("contact_email")).join(facts, "address", "left")
    phone = F.when(strip("phone") == "", F.coalesce("phone_number", "phone")).otherwise(F.col("phone"))
    return j.select(*key, "first_name", "last_name", "contact_email", phone.alias("phone"),
                    F.coalesce("matched", F.lit(False)).alias("matched"), *PERSON_FACTS)
