"""Owner-name analysis: entity classes, joint-owner split, name order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions import text as X
from leadspark.operators.common import bounded_broadcast

KEY = ["file_id", "line_no"]

# Whole words of company names: legal forms, then lines of business.
BUSINESS_TOKENS = ["LLC", "LLP", "LP", "LTD", "LIMITED", "INC", "INCORPORATED", "CORP", "CORPORATION", "CO", "COMPANY",
                   "PARTNERS", "PARTNERSHIP", "HOLDINGS", "GROUP", "ENTERPRISES", "VENTURES", "CAPITAL", "FUND",
                   "INVESTMENTS", "INVESTORS", "PROPERTIES", "REALTY", "RENTALS", "HOMES", "BUILDERS", "CONSTRUCTION",
                   "DEVELOPMENT", "MORTGAGE", "BANK", "CHURCH", "MINISTRIES"]
# Whole words that say the owner is a trust or an estate.
TRUST_TOKENS = ["TRUST", "TRUSTS", "TR", "TRUSTEE", "TRUSTEES", "REVOCABLE", "IRREVOCABLE", "LIVING", "TESTAMENTARY",
                "ESTATE"]
# Whole words of public bodies: levels of government, then institutions.
PUBLIC_TOKENS = ["CITY", "TOWN", "TOWNSHIP", "VILLAGE", "COUNTY", "STATE", "FEDERAL", "GOVERNMENT", "MUNICIPAL",
                 "MUNICIPALITY", "AUTHORITY", "DEPARTMENT", "DEPT", "DISTRICT", "SCHOOL", "COLLEGE", "UNIVERSITY",
                 "LIBRARY", "HOSPITAL"]


def _has_token(tokens: Column, words: list[str]) -> Column:
    return F.arrays_overlap(tokens, F.array(*[F.lit(w) for w in words]))


def entity_flags(name) -> Column:
    """struct(is_business, is_trust, is_public_entity, entity_type)."""
    n = F.col(name) if isinstance(name, str) else name
    tokens = F.split(F.upper(n), " ")
    biz = F.coalesce(_has_token(tokens, BUSINESS_TOKENS), F.lit(False))
    trust = F.coalesce(_has_token(tokens, TRUST_TOKENS), F.lit(False))
    public = F.coalesce(_has_token(tokens, PUBLIC_TOKENS), F.lit(False))
    kind = F.when(n.isNull() | (F.trim(n) == ""), "unknown").when(public, "public").when(biz, "business") \
        .when(trust, "trust").otherwise("person")
    return F.struct(biz.alias("is_business"), trust.alias("is_trust"), public.alias("is_public_entity"),
                    kind.alias("entity_type"))


def entity_classification(leads: DataFrame) -> DataFrame:
    """Owner name classified as person, business, trust or public entity."""
    e = entity_flags("owner_full_name")
    return leads.select(*KEY, "owner_full_name", e["is_business"].alias("is_business"),
                        e["is_trust"].alias("is_trust"), e["is_public_entity"].alias("is_public_entity"),
                        e["entity_type"].alias("entity_type"))


def name_parts(full: Column) -> Column:
    """Both owners of a joint name: an array of structs (``words``, ``suffix``, ``comma``).

    Words are in upper case without initials, unless there is nothing else.
    ``comma`` says that a comma stands after the first word, as in 'Smith, John'.
    """
    halves = F.slice(F.split(F.regexp_replace(full, r"(?i)\s+(?:&|and)\s+", "&"), r"\s*&\s*"), 1, 2)

    def part(half: Column) -> Column:
        name = X.split_suffix(half)
        words = F.filter(F.split(F.upper(name["name"]), r"[\s,.]+"), lambda w: F.length(w) > 0)
        long = F.filter(words, lambda w: F.length(w) > 1)
        return F.struct(F.when(F.size(long) > 0, long).otherwise(words).alias("words"), name["suffix"].alias("suffix"),
                        name["name"].rlike(r"^\s*[^\s,]+\s*,\s*[^\s,]").alias("comma"))

    return F.filter(F.transform(halves, part), lambda p: F.size(p["words"]) > 0)


def word_odds(names: DataFrame) -> DataFrame:
    """How much likelier each word is a first than a last name, as a logarithm.

    ``names`` holds ``first`` and ``last``; either may be null.
    """
    words = names.select(F.explode(F.array(*[F.struct(F.upper(c).alias("name"), F.lit(n).alias("is_first"))
                                             for c, n in (("first", 1), ("last", 0))])).alias("x"))
    words = words.select(F.explode(F.split(F.trim("x.name"), r"\s+")).alias("word"), "x.is_first").where(F.length("word") > 1)
    first = F.sum("is_first")
    return words.groupBy("word").agg(F.log((first + 0.5) / (F.count(F.lit(1)) - first + 0.5)).alias("odds"))


#: Weight of a comma after the first word, as a logarithm of odds.
COMMA_ODDS = 6.0


def name_order_odds(names: DataFrame, odds: DataFrame) -> DataFrame:
    """``full``, its ``parts`` and ``score``: above 0 if first names seem to come first.

    In each half with several words the outer two are weighed against each other.
    """
    parsed = names.select("full").where("full is not null").distinct().withColumn("parts", name_parts(F.col("full")))
    ends = F.flatten(F.transform(F.filter("parts", lambda p: F.size(p["words"]) > 1), lambda p: F.array(
        F.struct(F.element_at(p["words"], 1).alias("word"), F.lit(1).alias("sign")),
        F.struct(F.element_at(p["words"], -1).alias("word"), F.lit(-1).alias("sign")))))
    found = (parsed.select("full", F.explode(ends).alias("end")).select("full", "end.*")
             .join(bounded_broadcast(odds), "word").groupBy("full").agg(F.sum(F.col("sign") * F.col("odds")).alias("score")))
    commas = F.size(F.filter("parts", lambda p: p["comma"])) * COMMA_ODDS
    return parsed.join(found, "full", "left").withColumn("score", F.coalesce("score", F.lit(0.0)) - commas)


def owner_roles(parts: Column, first_last: Column) -> Column:
    """An array with ``first``, ``last`` and ``suffix`` of each owner; one without a last name shares the other's."""
    def person(p: Column) -> Column:
        words, several = p["words"], F.size(p["words"]) > 1
        return F.struct(F.when(several & ~first_last, F.get(words, 1)).otherwise(F.get(words, 0)).alias("first"),
                        F.when(several, F.when(first_last, F.element_at(words, -1)).otherwise(F.get(words, 0))).alias("last"),
                        p["suffix"].alias("suffix"))

    def share(people: Column) -> Column:
        shared = F.coalesce(F.get(people, 0)["last"], F.get(people, 1)["last"])
        return F.transform(people, lambda p: F.struct(p["first"].alias("first"), F.coalesce(p["last"], shared).alias("last"),
                                                      p["suffix"].alias("suffix")))

    return share(F.transform(parts, person))


def learn_word_odds(leads: DataFrame, person_cache: DataFrame | None = None) -> DataFrame:
    """Odds of words from the leads' separate name columns, widened by the names of cached persons.

    Cached names aren't split, so they are read with the leads' odds first; what
    they say about further words then counts too.
    """
    known = leads.select(F.col("owner_first_name").alias("first"), F.col("owner_last_name").alias("last")).unionByName(
        leads.select(F.col("owner_2_first_name").alias("first"), F.col("owner_2_last_name").alias("last")))
    if person_cache is None:
        return word_odds(known)
    people = person_cache.select(F.col("full_name").alias("full")).where(entity_flags("full")["entity_type"] == "person")
    read = name_order_odds(people, word_odds(known)).where("score != 0")
    people = read.select(F.explode(owner_roles(F.col("parts"), F.col("score") > 0)).alias("p")).select("p.first", "p.last")
    return word_odds(known.unionByName(people))


def split_owners(leads: DataFrame, odds: DataFrame | None = None) -> DataFrame:
    """Split joint owner names ('A B & C D', 'B A & C') into two owners.

    Whether first or last names come first is decided per name, from the odds of
    its words (learnt from the leads themselves if not given) and from the order
    that prevails in its file. A suffix stays with the owner it stands by, an owner
    without a last name shares the other's, and a second owner equal to the
    first is dropped. Companies, trusts and public bodies have no names here.
    """
    full = F.trim("owner_full_name")
    person = entity_flags("owner_full_name")["entity_type"] == "person"
    rows = leads.select(*KEY, "owner_full_name", F.when(person, full).alias("full"))
    read = rows.join(name_order_odds(rows, learn_word_odds(leads) if odds is None else odds), "full", "left")
    votes = read.groupBy("file_id").agg(F.log((F.count_if(F.col("score") > 0) + 1) / (F.count_if(F.col("score") < 0) + 1)).alias("usual"))
    read = read.join(votes, "file_id").withColumn("first_last", F.col("score") + F.col("usual") >= 0)
    people = read.withColumn("people", owner_roles(F.col("parts"), F.col("first_last")))
    one, two = F.get("people", 0), F.get("people", 1)
    same = one["first"].eqNullSafe(two["first"]) & one["last"].eqNullSafe(two["last"])

    def written(name: Column) -> Column:
        return F.initcap(F.lower(name))

    return people.select(
        *KEY, "owner_full_name", F.when(F.size("people") > 0, F.when(F.col("first_last"), "first_last").otherwise("last_first")).alias("name_order"),
        written(one["first"]).alias("owner_first_name"), written(one["last"]).alias("owner_last_name"), one["suffix"].alias("owner_suffix"),
        *[F.when(~same, value).alias(name) for name, value in {
            "owner_2_first_name": written(two["first"]), "owner_2_last_name": written(two["last"]), "owner_2_suffix": two["suffix"]}.items()])


def _order_vote(leads: DataFrame) -> Column:
    """'first_last' when the owner name starts with the first name,
    'last_first' when it starts with the last name, else null."""
    full = F.upper(F.trim("owner_full_name"))
    first = F.upper(F.trim("owner_first_name"))
    last = F.upper(F.trim("owner_last_name"))
    return (F.when(full.startswith(F.concat(first, F.lit(" "))), "first_last")
            .when(full.startswith(F.concat(last, F.lit(" "))), "last_first"))


def majority_name_order(leads: DataFrame) -> DataFrame:
    """Each file's dominant owner-name order (by row vote; ties to
    'first_last') and first/last names swapped on rows that disagree.
    Votes are a grouped count per file, so any file size is fine."""
    v = leads.withColumn("_vote", _order_vote(leads))
    votes = v.filter(F.col("_vote").isNotNull()).groupBy("file_id", "_vote").count()
    major = votes.groupBy("file_id").agg(
        F.min(F.struct((-F.col("count")).alias("n"), F.col("_vote").alias("v")))["v"].alias("file_order"))
    j = v.join(major, "file_id", "left").withColumn("file_order", F.coalesce("file_order", F.lit("first_last")))
    swap = F.coalesce(F.col("_vote") != F.col("file_order"), F.lit(False))
    return j.select(*KEY, "file_order", F.col("_vote").alias("row_order"), swap.alias("swapped"),
                    F.when(swap, F.col("owner_last_name")).otherwise(F.col("owner_first_name")).alias("first_name"),
                    F.when(swap, F.col("owner_first_name")).otherwise(F.col("owner_last_name")).alias("last_name"))
