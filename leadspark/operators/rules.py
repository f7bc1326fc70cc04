"""Rule engines that score leads.

A rule set is data: flags give points when a condition holds, scales give
points by the range a number lies in. All rules of a set are evaluated in one
projection, and each can report its own points. The only statistics they need
(ages per file, the usual property type of a file) are grouped aggregates
sent back to the rows, one small row per file.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions import text as X
from leadspark.operators.names import entity_flags

KEY = ["file_id", "line_no"]
INF = float("inf")

# Answers of demographic questions from low to high, as lead files write them.
ORDINAL_CODES = {
    "ownrent": ["Definite Renter", "Probable Renter", "Unknown", "Probable Owner", "Definite Owner"],
    "maritalstatus": ["Single", "Inferred Single", "Inferred Married", "Married"],
    "householdincome": ["Under $20K", "$20K-$39K", "$40K-$59K", "$60K-$79K", "$80K-$99K", "$100K-$149K", "$150K+"],
    "education": ["Unknown", "High School", "Some College", "Bachelor", "Graduate"],
    "lengthofresidence": ["Less than 1 year", "1-2 years", "3-5 years", "6-10 years", "11-15 years", "15+ years"],
    "presenceofchildren": ["N", "Y"],
    "demo_gender": ["F", "M"],
}

# Property types of lead files (lower case) by what stands on the lot.
PROPERTY_KINDS = {
    "house": ["single family", "sfr", "townhouse", "duplex", "mobile home"],
    "shared": ["condo", "multi-family"],
    "land": ["vacant land", "land", "agricultural"],
    "business": ["commercial"],
}
ROOF_LIFE_YEARS = 25


@dataclass(frozen=True)
class Flag:
    """``points`` when the SQL ``condition`` is true; unknown counts as false."""

    name: str
    condition: str
    points: int

    def column(self) -> Column:
        return F.when(F.expr(self.condition), self.points).otherwise(0)


@dataclass(frozen=True)
class Scale:
    """Points by range: ``steps`` are (upper bound, points) in rising order,
    each range without its upper bound. ``unknown`` is for missing numbers."""

    name: str
    measure: str
    steps: tuple[tuple[float, int], ...]
    unknown: int = 0

    def column(self) -> Column:
        value = F.expr(self.measure).cast("double")
        out = F.when(value.isNull(), self.unknown)
        for below, points in self.steps[:-1]:
            out = out.when(value < below, points)
        return out.otherwise(self.steps[-1][1])


def points(rules: list[Flag | Scale], base: int = 0) -> Column:
    """Sum of all rules' points on top of ``base``."""
    return reduce(lambda total, rule: total + rule.column(), rules, F.lit(base))


def points_by_rule(rules: list[Flag | Scale]) -> Column:
    """map<rule name, points>."""
    return F.create_map(*[c for rule in rules for c in (F.lit(rule.name), rule.column())])


# ------------------------------------------------------------ rule inputs

def answer_code(column: str, codes: dict[str, list[str]] = ORDINAL_CODES) -> Column:
    """Place of an answer in its order, from 1; 0 for anything else. Case and
    outer blanks don't matter, and a gender counts by its first letter."""
    given = F.lower(F.trim(column))
    if column == "demo_gender":
        given = F.when(given.isin("f", "m", "female", "male"), F.substring(given, 1, 1))
    known = F.array(*[F.lit(a.lower()) for a in codes[column]])
    return F.coalesce(F.array_position(known, given), F.lit(0)).cast("int")


def ordinal_encoding(leads: DataFrame, codes: dict[str, list[str]] = ORDINAL_CODES) -> DataFrame:
    """Demographic answers as ordered integers."""
    return leads.select(*KEY, *[answer_code(c, codes).alias(c) for c in codes])


def property_kind(c="property_type") -> Column:
    """'house', 'shared', 'land' or 'business'; null for other texts."""
    kind, given = F.lit(None).cast("string"), F.lower(F.trim(c))
    for name, texts in PROPERTY_KINDS.items():
        kind = F.when(given.isin(texts), name).otherwise(kind)
    return kind


def own_facts(leads: DataFrame) -> DataFrame:
    """Add what the rules read of the leads alone. Done before look-ups, these
    then carry short facts along instead of names and addresses."""
    entity = entity_flags("owner_full_name")
    return leads.withColumns({
        **{name: _yes(entity[name]) for name in ("is_business", "is_trust", "is_public_entity")},
        "no_name": X.is_blank("owner_full_name"),
        "owner_lives_there": _yes(X.read_flag("owner_occupied")),
        "lives_elsewhere": _yes(X.read_flag("absentee_owner")),
        "no_mail": _yes(X.read_flag("do_not_mail")),
        "known_dead": _yes(X.read_flag("deceased")),
        "has_phone": ~X.is_blank("phone1") | ~X.is_blank("phone2"),
        "kind": property_kind(),
        "in_apartment": _yes(property_kind() == "shared") | _yes(F.lower("property_address").rlike(r"\b(apt|apartment|unit)\b|#")),
        "price_growth": F.try_divide("market_price", F.nullif("last_sale_price", F.lit(0.0))),
        **{f"{c}_code": answer_code(c) for c in ("ownrent", "householdincome", "lengthofresidence", "presenceofchildren")},
    })


def _yes(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def rule_inputs(enriched: DataFrame, as_of_year: int) -> DataFrame:
    """Add what the rules read to enriched leads (``enrich.enrich_rows``),
    with or without their ``own_facts``."""
    rows = enriched if "known_dead" in enriched.columns else own_facts(enriched)
    year = F.lit(as_of_year)
    return rows.withColumns({
        "lives_there": F.col("owner_lives_there") | _yes(F.col("currently_lives")),
        "owner_died": F.col("known_dead") | F.col("person_date_of_death").isNotNull(),
        "years_owned": year - F.year("last_sale_date"),
        "home_age": year - F.coalesce("property_year_built", "year_built"),
    }).withColumn("roof_age", F.pmod(F.greatest("home_age", F.lit(0)), F.lit(ROOF_LIFE_YEARS)))


def with_usual_kind(df: DataFrame) -> DataFrame:
    """Add ``usual_kind``: the commonest property kind of the row's file."""
    counts = df.filter("kind IS NOT NULL").groupBy("file_id", "kind").count()
    usual = counts.groupBy("file_id").agg(F.max(F.struct("count", "kind"))["kind"].alias("usual_kind"))
    return df.join(F.broadcast(usual), "file_id", "left")


# --------------------------------------------------------------- rule sets

#: How likely an owner is to sell: from 100, above which a lead is worth a mailing.
REAL_ESTATE_RULES = [
    Flag("public_owner", "is_public_entity", -200),
    Flag("company_owner", "is_business", -40),
    Flag("no_name", "no_name", -100),
    Flag("no_mail", "no_mail", -200),
    Flag("address_failed", "verification_failed", -100),
    Flag("lives_elsewhere", "lives_elsewhere", 40),
    Flag("lives_there", "lives_there", -25),
    Flag("owner_died", "owner_died", 50),
    Flag("unusual_property", "kind <> usual_kind", -30),
    Scale("mail_distance_km", "dist_km", ((25, -15), (100, 10), (400, 30), (INF, 50)), unknown=-20),
    Scale("equity_percent", "equity_percent", ((10, 35), (40, -10), (75, 10), (INF, 30))),
    Scale("years_owned", "years_owned", ((4, -40), (10, 0), (20, 20), (INF, 35))),
    Scale("price_growth", "price_growth", ((1, -35), (1.4, 0), (2.5, 20), (INF, 35))),
    Scale("owner_age", "age", ((35, -10), (55, 0), (70, 20), (INF, 40))),
]

#: How likely an owner is to need a new roof.
ROOFING_RULES = [
    Flag("public_owner", "is_public_entity", -100),
    Flag("no_name", "no_name", -80),
    Flag("no_mail", "no_mail", -200),
    Flag("no_building", "kind = 'land'", -150),
    Flag("lives_there", "lives_there", 25),
    Scale("roof_age", "roof_age", ((8, -40), (15, 5), (20, 30), (INF, 50))),
    Scale("years_owned", "years_owned", ((2, -10), (6, 5), (INF, 20))),
    Scale("equity_percent", "equity_percent", ((20, -25), (50, 5), (INF, 20))),
    Scale("owner_age", "age", ((35, -15), (75, 15), (INF, 0))),
]

#: The building alone, for roofing and solar panels (at most 100 points).
ROOF_RULES = [
    Scale("roof_age", "roof_age", ((5, 40), (12, 25), (20, 10), (INF, 30))),
    Scale("roof_size", "living_area_sqft", ((900, 5), (1500, 20), (4000, 40), (INF, 30))),
    Flag("own_roof", "kind = 'house'", 20),
]

#: The household, for solar panels (at most 100 points).
SOLAR_HOUSEHOLD_RULES = [
    Scale("owner", "ownrent_code", ((4, 0), (5, 20), (INF, 30))),
    Scale("owner_age", "age", ((30, 5), (45, 20), (70, 25), (INF, 10)), unknown=10),
    Scale("income", "householdincome_code", ((3, 0), (5, 10), (INF, 20))),
    Scale("household_size", "householdsize", ((2, 5), (4, 10), (INF, 15))),
    Scale("residence", "lengthofresidence_code", ((2, 0), (3, 5), (INF, 10))),
]

#: Household points beside those for the age, which depend on the file.
DEMOGRAPHIC_RULES = [
    Scale("owner", "ownrent_code", ((4, 0), (5, 10), (INF, 20))),
    Scale("household_size", "householdsize", ((3, 0), (6, 10), (INF, 5))),
    Scale("residence", "lengthofresidence_code", ((3, 0), (6, 10), (INF, 5))),
    Flag("children", "presenceofchildren_code = 2", 10),
    Flag("owner_died", "owner_died", -200),
]

NO_PROSPECT = "ownrent_code IN (1, 2) OR is_business OR is_public_entity OR no_mail"


def real_estate_score(inputs: DataFrame, name: str = "score") -> DataFrame:
    return with_usual_kind(inputs).withColumn(name, points(REAL_ESTATE_RULES, base=100))


def solar_score(inputs: DataFrame) -> DataFrame:
    """0.7 household points + 0.3 roof points; 0 for renters, businesses,
    public bodies, apartments and owners who want no mail."""
    household, roof = points(SOLAR_HOUSEHOLD_RULES), points(ROOF_RULES)
    none = F.expr(f"{NO_PROSPECT} OR in_apartment")
    return inputs.withColumns({
        "demo_score": household.cast("double"), "roof_score": roof.cast("double"),
        "score": F.when(none, 0.0).otherwise(F.round(0.7 * household + 0.3 * roof, 2))})


def demographic_score(inputs: DataFrame) -> DataFrame:
    """``demo_score``: household points, and 30 for an age in the middle half
    of the file's ages or 15 for another known age. 0 for renters, businesses,
    public bodies and owners who want no mail. Ages take few values, so their
    quartiles need little memory for files of any size."""
    half = inputs.groupBy("file_id").agg(F.percentile("age", F.array(F.lit(0.25), F.lit(0.75))).alias("_half"))
    age = F.when(F.col("age").between(F.col("_half")[0], F.col("_half")[1]), 30).when(F.col("age").isNotNull(), 15).otherwise(0)
    score = F.when(F.expr(NO_PROSPECT), 0).otherwise(points(DEMOGRAPHIC_RULES) + age)
    return inputs.join(F.broadcast(half), "file_id", "left").withColumn("demo_score", score.cast("double")).drop("_half")


def blended_score(demo: str, finance: str, solar: str) -> Column:
    """0.5 demographic + 0.4 finance + 0.1 solar; 0 for apartments."""
    parts = [F.lit(w) * F.coalesce(F.col(c), F.lit(0.0)) for w, c in ((0.5, demo), (0.4, finance), (0.1, solar))]
    return F.when(F.col("in_apartment"), 0.0).otherwise(F.round(sum(parts[1:], parts[0]), 2))


# ------------------------------------------------- roofing qualification

MIN_SCORE, MIN_ROOF, MIN_HOUSEHOLD = 100, 50, 20


def roofing_flags(inputs: DataFrame) -> DataFrame:
    """Five tests of a roofing prospect; all must hold to qualify."""
    tests = {
        "meets_score": points(ROOFING_RULES, base=100) >= MIN_SCORE,
        "meets_roof_score": points(ROOF_RULES) >= MIN_ROOF,
        "meets_demo_score": F.col("demo_score") >= MIN_HOUSEHOLD,
        "is_current_resident": F.col("lives_there"),
        "is_valid_entity": F.expr("NOT is_business AND NOT is_public_entity"),
    }
    rows = demographic_score(inputs).select(*KEY, *[t.alias(name) for name, t in tests.items()])
    return rows.withColumn("is_qualified", F.expr(" AND ".join(tests)))


QUALIFY_POINTS = 100
#: The best range of a field earns more than the acceptable one around it.
QUALIFICATION_RULES = [
    Scale("roof_age", "roof_age", ((10, -30), (15, 10), (19, 20), (INF, 30))),
    Scale("living_area", "living_area_sqft", ((1000, 0), (1600, 10), (3000, 20), (5000, 10), (INF, 0))),
    Scale("market_price", "market_price", ((120000, 0), (220000, 10), (600000, 20), (1000000, 10), (INF, 0))),
    Scale("bedrooms", "num_bedrooms", ((2, 0), (3, 5), (5, 10), (INF, 5))),
    Scale("equity_percent", "equity_percent", ((20, 0), (45, 10), (INF, 20))),
    Scale("owner_age", "age", ((35, 0), (50, 10), (70, 20), (INF, 10))),
    Scale("income", "householdincome_code", ((4, 0), (5, 10), (INF, 20))),
    Scale("household_size", "householdsize", ((2, 0), (6, 10), (INF, 5))),
    Flag("owner", "ownrent_code >= 4", 15),
    Flag("lives_there", "lives_there", 15),
    Flag("no_name", "no_name", -25),
    Flag("company_owner", "is_business", -25),
    Flag("po_box", r"lower(mail_street_address) RLIKE '\\bp\\.?o\\.? box'", -15),
]


def roofing_points(inputs: DataFrame) -> DataFrame:
    """Points towards a roofing qualification with each rule's part, or the
    first reason that rules a lead out, whatever its points."""
    reason = (F.when(F.col("is_public_entity"), "public_entity").when(F.col("verification_failed"), "address_verification")
              .when(F.col("in_apartment"), "apartment").when(F.col("kind").isin("land", "business"), "property_use"))
    rows = inputs.select(*KEY, reason.alias("disqualified_by"), points(QUALIFICATION_RULES).alias("points"),
                         points_by_rule(QUALIFICATION_RULES).alias("rule_points"))
    fits = F.col("disqualified_by").isNull()
    return rows.select(*KEY, "disqualified_by", F.when(fits, F.col("points")).otherwise(0).alias("points"),
                       (fits & (F.col("points") >= QUALIFY_POINTS)).alias("is_qualified"),
                       F.when(fits, F.col("rule_points")).alias("rule_points"))


def qualification_summary(qualified: DataFrame) -> DataFrame:
    """Per file: qualified rate, mean, least, most and median points, and for
    each rule the share of evaluated leads that got no points from it."""
    names = [rule.name for rule in QUALIFICATION_RULES]
    missed = [F.lit(100.0) * F.avg((F.col("rule_points")[n] <= 0).cast("double")) for n in names]
    shares = F.create_map(*[c for n, m in zip(names, missed) for c in (F.lit(n), m)])
    return qualified.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"), (100 * F.avg(F.col("is_qualified").cast("double"))).alias("qualified_pct"),
        F.avg("points").alias("mean_points"), F.min("points").alias("min_points"), F.max("points").alias("max_points"),
        F.percentile("points", 0.5).alias("median_points"), shares.alias("rule_failure_pct"))
