"""Enrichment of lead rows by joins to reference and look-up tables.

Look-ups that a live service would answer per row are left joins here:

* ``zip_ref`` (fixed size) is broadcast after a row-count check;
* ``person_cache`` / ``property_cache`` grow with the data; each is first
  reduced to its latest answer per key (a grouped aggregate) and then
  joined with a shuffle join, where adaptive execution splits hot keys;
* geometric look-ups (nearest ZIP, weather) are turned into equi-joins on
  grid cells or exact coordinates, never into all-pairs comparisons.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadspark.functions import text as X
from leadspark.functions.dates import age_from_yyyymm, as_date
from leadspark.functions.geo import EARTH_RADIUS_KM, EARTH_RADIUS_MILES, haversine
from leadspark.operators.common import bounded_broadcast, norm_key

KEY = ["file_id", "line_no"]

ZIP_MEASURES = ["population", "density", "age_median", "divorced", "family_dual_income",
                "income_household_median", "home_value", "education_some_college"]


# ------------------------------------------------------------- ZIP joins

def zip_demographics(leads: DataFrame, zips: DataFrame) -> DataFrame:
    """Eight ZIP measures appended by normalised property ZIP (left join)."""
    z = bounded_broadcast(zips.select(F.col("zip").alias("property_zip5"), *ZIP_MEASURES))
    l = leads.select(*KEY, X.zip5("property_zip_code").alias("property_zip5"))
    return l.join(z, "property_zip5", "left").select(*KEY, "property_zip5", *ZIP_MEASURES)


def zip_distance(leads: DataFrame, zips: DataFrame) -> DataFrame:
    """Great-circle km between the mailing and property ZIP centroids."""
    zc = bounded_broadcast(zips.select("zip", "lat", "lng"))
    m = zc.select(F.col("zip").alias("_mz"), F.col("lat").alias("_mlat"), F.col("lng").alias("_mlng"))
    p = zc.select(F.col("zip").alias("_pz"), F.col("lat").alias("_plat"), F.col("lng").alias("_plng"))
    l = leads.select(*KEY, X.zip5("mail_zip_code").alias("_mz"), X.zip5("property_zip_code").alias("_pz"))
    j = l.join(m, "_mz", "left").join(p, "_pz", "left")
    d = haversine("_mlat", "_mlng", "_plat", "_plng", EARTH_RADIUS_KM)
    return j.select(*KEY, d.alias("dist_km"))


# Grid cell size in degrees for radius searches.
CELL_DEG = 0.5
MILES_PER_DEG_LAT = 2 * math.pi * EARTH_RADIUS_MILES / 360


def _cells_within(lat: Column, lng: Column, radius_miles: float) -> Column:
    """Array of (cy, cx) grid cells that a circle of ``radius_miles`` around
    the point can touch (bounding box, widened toward the poles)."""
    dlat = radius_miles / MILES_PER_DEG_LAT + 0.01
    worst = F.least(F.lit(89.0), F.abs(lat) + F.lit(dlat))
    dlng = F.lit(radius_miles / MILES_PER_DEG_LAT) / F.cos(F.radians(worst)) + F.lit(0.01)
    ys = F.sequence(F.floor((lat - dlat) / CELL_DEG), F.floor((lat + dlat) / CELL_DEG))
    xs = F.sequence(F.floor((lng - dlng) / CELL_DEG), F.floor((lng + dlng) / CELL_DEG))
    return F.flatten(F.transform(ys, lambda y: F.transform(xs, lambda x: F.struct(y.alias("cy"), x.alias("cx")))))


def nearest_zip(leads: DataFrame, zips: DataFrame, radius_miles: float = 30.0) -> DataFrame:
    """Nearest ZIP centroid within ``radius_miles`` for leads without a
    usable property ZIP but with coordinates.

    Each ZIP is copied into the grid cells its search circle touches; each
    distinct lead point probes only its own cell, so the work is
    proportional to points times nearby ZIPs.
    """
    need = leads.filter(X.zip5("property_zip_code").isNull() & F.col("property_latitude").isNotNull()
                        & F.col("property_longitude").isNotNull())
    pts = need.select(F.col("property_latitude").alias("_lat"), F.col("property_longitude").alias("_lng")).distinct()
    pts = pts.withColumn("cy", F.floor(F.col("_lat") / CELL_DEG)).withColumn("cx", F.floor(F.col("_lng") / CELL_DEG))
    zc = zips.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull()) \
        .select("zip", "lat", "lng", F.explode(_cells_within(F.col("lat"), F.col("lng"), radius_miles)).alias("c")) \
        .select("zip", "lat", "lng", F.col("c.cy").alias("cy"), F.col("c.cx").alias("cx"))
    cand = pts.join(zc, ["cy", "cx"]).withColumn("miles", haversine("_lat", "_lng", "lat", "lng", EARTH_RADIUS_MILES)) \
        .filter(F.col("miles") <= radius_miles)
    best = cand.groupBy("_lat", "_lng").agg(F.min(F.struct("miles", "zip")).alias("b"))
    j = need.select(*KEY, F.col("property_latitude").alias("_lat"), F.col("property_longitude").alias("_lng")) \
        .join(best, ["_lat", "_lng"], "left")
    return j.select(*KEY, F.col("b.zip").alias("zip"), F.col("b.miles").alias("miles"))


def letter_groups(c) -> Column:
    """All distinct runs of up to three characters in a text, the empty one included."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(c), F.lit(1)))
    run = lambda n: F.transform(starts, lambda i: F.substr(F.col(c), i, F.lit(n)))
    return F.array_distinct(F.concat(*[run(n) for n in range(4)]))


def zip_from_county(leads: DataFrame, zips: DataFrame) -> DataFrame:
    """Smallest ZIP whose county and state contain the lead's county and
    state (case-insensitive, trimmed) for leads without a usable ZIP.

    Counties are indexed by their letter groups. A text that contains the
    lead's county also contains its first three letters, so an equality join
    on these finds all candidates.
    """
    need = leads.filter(X.zip5("property_zip_code").isNull() & F.col("property_county").isNotNull()
                        & F.col("property_state_name_short_code").isNotNull()) \
        .select(*KEY, norm_key("property_county").alias("_c"), norm_key("property_state_name_short_code").alias("_s"))
    probes = need.select("_c", "_s").distinct().withColumn("_group", F.substring("_c", 1, 3))
    counties = zips.filter(F.col("county_name").isNotNull()) \
        .groupBy(norm_key("county_name").alias("_zc"), norm_key("state_id").alias("_zs")).agg(F.min("zip").alias("_zip")) \
        .withColumn("_group", F.explode(letter_groups("_zc")))
    hit = probes.join(counties, "_group").filter(F.col("_zc").contains(F.col("_c")) & F.col("_zs").contains(F.col("_s")))
    best = hit.groupBy("_c", "_s").agg(F.min("_zip").alias("zip"))
    return need.join(best, ["_c", "_s"], "left").select(*KEY, "zip")


# ------------------------------------------------------- cache look-ups

PERSON_FIELDS = ["gender", "date_of_birth", "date_of_death", "education", "household_income", "results"]


def latest_person(persons: DataFrame, by: tuple = ("full_name", "street")) -> DataFrame:
    """One cache answer per (full_name, street), or per key ``by`` made of them: latest uploaded_at, ties to
    the smallest gender, then smallest results (nulls last)."""
    # Remaining ties are broken by the other fields, non-null first, so
    # the choice never depends on row order.
    rest = [c for c in PERSON_FIELDS if c not in ("gender", "results")]
    order = F.struct(
        (-F.unix_micros("uploaded_at")).alias("t"),
        F.col("gender").isNull().alias("gn"), F.col("gender").alias("g"),
        F.col("results").isNull().alias("rn"), F.col("results").alias("r"),
        *[x for c in rest for x in (F.col(c).isNull().alias(f"{c}_n"), F.col(c).alias(f"{c}_v"))],
        *[F.col(c).alias(f"_{c}") for c in PERSON_FIELDS])
    best = persons.groupBy(*by).agg(F.min(order).alias("b"))
    return best.select(*by, *[F.col(f"b._{c}").alias(c) for c in PERSON_FIELDS])


def person_append(leads: DataFrame, persons: DataFrame) -> DataFrame:
    """Latest cached person record by (owner name, title-cased street)."""
    p = latest_person(persons).withColumn("_hit", F.lit(True))
    l = leads.select(*KEY, F.col("owner_full_name").alias("full_name"),
                     X.title_case("property_address").alias("street"))
    j = l.join(p, ["full_name", "street"], "left")
    return j.select(*KEY, F.coalesce(F.col("_hit"), F.lit(False)).alias("person_matched"), *PERSON_FIELDS)


# Parsed layout of a cached property answer (leaves kept as text, cast later).
_S = T.StringType()
PROPERTY_SCHEMA = T.StructType([
    T.StructField("use", T.StructType([T.StructField("code", _S), T.StructField("group", _S)])),
    T.StructField("sale", T.StructType([T.StructField("last_price", _S), T.StructField("last_date", _S)])),
    T.StructField("building", T.StructType([T.StructField("year_built", _S), T.StructField("stories", _S),
                                            T.StructField("area_sqft", _S)])),
    T.StructField("owner", T.StructType([T.StructField("occupied", _S)])),
    T.StructField("mortgage", T.StructType([T.StructField("amount", _S)])),
])


def parse_property(c) -> Column:
    """Struct of the cached JSON answer; unparsable text gives null."""
    x = F.col(c) if isinstance(c, str) else c
    return F.from_json(x, PROPERTY_SCHEMA, {"mode": "PERMISSIVE"})


def _whole(x: Column, t: str) -> Column:
    d = x.try_cast("double")
    return F.when(d == F.floor(d), d.try_cast(t))


def property_facts(props: DataFrame, mailing: bool, key: str, name: str) -> DataFrame:
    """Parsed facts ``name`` of the latest answer per normalised address, of
    mailing or of property addresses, with the address as ``key`` (see
    ``match_key``). Each answer is parsed once, so its text stays out of the joins with leads."""
    k = props.filter(F.col("is_mailing_address") == mailing).select(
        norm_key("address").alias("_a"), norm_key("city").alias("_c"), norm_key("state").alias("_s"), F.col("zip_code").alias("_z"),
        F.struct("fetched_at", F.col("api_response").isNotNull().alias("n"), "api_response").alias("b"))
    p = parse_property("_json")
    return k.select(match_key("_a", "_c", "_s", "_z").alias(key), "b").groupBy(key).agg(F.max("b")["api_response"].alias("_json")).select(
        key, F.struct(
            p["use"]["group"].alias("use_group"), _whole(p["sale"]["last_price"], "bigint").alias("price"),
            _whole(p["building"]["year_built"], "int").alias("year"), _whole(p["mortgage"]["amount"], "bigint").alias("mortgage")).alias(name))


def latest_property(props: DataFrame) -> DataFrame:
    """Latest cached answer per normalised (address, city, state, zip, mailing)."""
    k = props.select(norm_key("address").alias("_a"), norm_key("city").alias("_c"), norm_key("state").alias("_s"),
                     F.col("zip_code").alias("_z"), F.col("is_mailing_address").alias("_m"),
                     "fetched_at", "api_response")
    best = k.groupBy("_a", "_c", "_s", "_z", "_m").agg(
        F.max(F.struct("fetched_at", F.col("api_response").isNotNull().alias("n"), "api_response")).alias("b"))
    return best.select("_a", "_c", "_s", "_z", "_m", F.col("b.fetched_at").alias("fetched_at"),
                       F.col("b.api_response").alias("api_response"))


def property_append(leads: DataFrame, props: DataFrame) -> DataFrame:
    """Cached property facts by property address, else by mailing address."""
    latest = latest_property(props)
    lp = latest.filter(~F.col("_m")).select(F.col("_a").alias("_pa"), F.col("_c").alias("_pc"), F.col("_s").alias("_ps"),
                                            F.col("_z").alias("_pz"), F.col("api_response").alias("_pj"))
    lm = latest.filter(F.col("_m")).select(F.col("_a").alias("_ma"), F.col("_c").alias("_mc"), F.col("_s").alias("_ms"),
                                           F.col("_z").alias("_mz"), F.col("api_response").alias("_mj"),
                                           F.lit(True).alias("_mhit"))
    lp = lp.withColumn("_phit", F.lit(True))
    l = leads.select(*KEY,
                     norm_key("property_address").alias("_pa"), norm_key("property_city").alias("_pc"),
                     norm_key("property_state_name_short_code").alias("_ps"), X.zip5("property_zip_code").alias("_pz"),
                     norm_key("mail_street_address").alias("_ma"), norm_key("mail_city").alias("_mc"),
                     norm_key("mail_state_name_short_code").alias("_ms"), X.zip5("mail_zip_code").alias("_mz"))
    j = l.join(lp, ["_pa", "_pc", "_ps", "_pz"], "left").join(lm, ["_ma", "_mc", "_ms", "_mz"], "left")
    matched = F.when(F.col("_phit"), "property").when(F.col("_mhit"), "mail")
    js = F.when(F.col("_phit"), F.col("_pj")).otherwise(F.col("_mj"))
    p = parse_property(js)
    return j.select(*KEY, matched.alias("matched_as"), p["use"]["group"].alias("use_group"),
                    _whole(p["sale"]["last_price"], "bigint").alias("last_sale_price"),
                    _whole(p["building"]["year_built"], "int").alias("year_built"),
                    _whole(p["mortgage"]["amount"], "bigint").alias("mortgage_amount"))


def stale_cache_worklist(leads: DataFrame, props: DataFrame) -> DataFrame:
    """Property keys whose cached answer is missing or incomplete."""
    keys = leads.select(norm_key("property_address").alias("address"), norm_key("property_city").alias("city"),
                        norm_key("property_state_name_short_code").alias("state"),
                        X.zip5("property_zip_code").alias("zip")) \
        .dropna().distinct()
    latest = latest_property(props).filter(~F.col("_m")).select(
        F.col("_a").alias("address"), F.col("_c").alias("city"), F.col("_s").alias("state"),
        F.col("_z").alias("zip"), "api_response", F.lit(True).alias("_hit"))
    j = keys.join(latest, ["address", "city", "state", "zip"], "left")
    p = parse_property("api_response")
    complete = p.isNotNull() & p["use"]["code"].isNotNull() & p["sale"]["last_price"].isNotNull() \
        & p["building"]["year_built"].isNotNull()
    reason = F.when(F.col("_hit").isNull(), "missing").when(~F.coalesce(complete, F.lit(False)), "incomplete")
    return j.select("address", "city", "state", "zip", reason.alias("reason")).filter(F.col("reason").isNotNull())


def address_flags(results) -> Column:
    """struct(currently_lives, verification_failed) from result codes.

    Codes are read in order: AS03 fails and stops; an AE code other than
    AE08/AE09 stops without a failure; an AE08 or AE09 read before the stop
    is a failure all the same.
    """
    r = F.col(results) if isinstance(results, str) else results
    lives = ~(r.contains("VS01") | r.contains("AS12"))
    codes = F.transform(F.split(r, ","), lambda c: F.trim(c))
    init = F.struct(F.lit(False).alias("done"), F.lit(None).cast("boolean").alias("val"),
                    F.lit(False).alias("mem"))

    def step(acc, c):
        stop_true = c == "AS03"
        is_ae = c.startswith("AE")
        keep = c.isin("AE08", "AE09")
        return F.when(acc["done"], acc).otherwise(
            F.when(stop_true, F.struct(F.lit(True).alias("done"), F.lit(True).alias("val"), acc["mem"].alias("mem")))
            .when(is_ae & keep, F.struct(F.lit(False).alias("done"), acc["val"].alias("val"), F.lit(True).alias("mem")))
            .when(is_ae, F.struct(F.lit(True).alias("done"), F.lit(False).alias("val"), acc["mem"].alias("mem")))
            .otherwise(acc))

    st = F.aggregate(codes, init, step)
    failed = F.when(st["mem"], F.lit(True)).when(st["done"], st["val"])
    return F.struct(F.when(r.isNotNull(), lives).alias("currently_lives"),
                    F.when(r.isNotNull(), failed).alias("verification_failed"))


def address_result_flags(persons: DataFrame) -> DataFrame:
    """Moved / failed flags of each cached person answer."""
    f = address_flags("results")
    return persons.select("full_name", "street", "uploaded_at",
                          f["currently_lives"].alias("currently_lives"),
                          f["verification_failed"].alias("verification_failed"))


# --------------------------------------------------------------- weather

def weather_flags(weather: DataFrame, as_of="2025-09-30", days: int = 90, wind_limit: float = 20.0) -> DataFrame:
    """Per location: hail, storm and high-wind day counts in the window.

    Aggregated before it meets the leads, so the join input is one row per
    location."""
    d = as_date(as_of)
    w = weather.filter((F.col("day") >= F.date_sub(d, days)) & (F.col("day") <= d))
    cond = F.lower(F.coalesce(F.col("conditions"), F.lit("")))
    desc = F.lower(F.coalesce(F.col("description"), F.lit("")))

    def has(*words):
        return sum_or([cond.contains(x) | desc.contains(x) for x in words])

    hail = has("hail")
    storm = has("storm", "thunder", "lightning")
    wind = F.coalesce(F.col("windspeed") >= wind_limit, F.lit(False))
    return w.groupBy("latitude", "longitude").agg(
        F.count(F.when(hail, 1)).cast("int").alias("hail_days"),
        F.count(F.when(storm, 1)).cast("int").alias("storm_days"),
        F.count(F.when(wind, 1)).cast("int").alias("wind_days"))


def sum_or(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def weather_events(leads: DataFrame, weather: DataFrame, as_of="2025-09-30", days: int = 90) -> DataFrame:
    """Severe-weather day counts at each lead's exact coordinates."""
    wf = weather_flags(weather, as_of, days)
    l = leads.filter(F.col("property_latitude").isNotNull() & F.col("property_longitude").isNotNull()) \
        .select(*KEY, F.col("property_latitude").alias("latitude"), F.col("property_longitude").alias("longitude"))
    j = l.join(wf, ["latitude", "longitude"], "left")
    cnt = [F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in ["hail_days", "storm_days", "wind_days"]]
    j = j.select(*KEY, *cnt)
    return j.withColumn("has_event", (F.col("hail_days") + F.col("storm_days") + F.col("wind_days")) > 0)


def weather_uplift(leads: DataFrame, weather: DataFrame, base_col: str = "equity_percent",
                   as_of="2025-09-30", days: int = 90) -> DataFrame:
    """Roofing score raised for recent hail, storm and wind, capped so the
    score stays within 0..100. ``base_col`` holds the score to raise."""
    wf = weather_flags(weather, as_of, days)
    base = F.coalesce(F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col(base_col).cast("double"))), F.lit(50.0))
    l = leads.select(*KEY, base.alias("base"), F.col("property_latitude").alias("latitude"),
                     F.col("property_longitude").alias("longitude"))
    j = l.join(wf, ["latitude", "longitude"], "left")
    cap = F.least(F.lit(20.0), 100 - F.col("base"))
    part = lambda c, lim, share: F.when(F.coalesce(F.col(c), F.lit(0)) > 0, F.least(F.lit(lim), share * cap)).otherwise(0.0)
    inc = F.least(part("hail_days", 10.0, 0.5) + part("storm_days", 7.0, 0.35) + part("wind_days", 5.0, 0.25), cap)
    j = j.withColumn("inc", inc.cast("double"))
    return j.select(*KEY, "base", "inc", F.least(F.lit(100.0), F.greatest(F.lit(0.0), F.col("base") + F.col("inc")))
                    .alias("score"))


# --------------------------------------------------------- ZIP gap fill

# Lines per block for the two-level nearest-neighbour search along a file.
GAP_BLOCK = 4096


def gap_fill_property_zip(leads: DataFrame, block: int = GAP_BLOCK) -> DataFrame:
    """Fill a missing property ZIP from the nearest line of the same file.

    Two levels keep every window small even for a bulk file: inside a block
    of ``block`` lines a window finds the neighbours; a per-block summary
    (first and last ZIP line) carries neighbours across blocks.
    """
    d = leads.groupBy(*KEY).agg(F.max(X.zip5("property_zip_code")).alias("zip"))
    d = d.withColumn("_b", F.floor(F.col("line_no") / block))
    hit = F.when(F.col("zip").isNotNull(), F.struct("line_no", "zip"))
    # Both neighbours use growing frames (unbounded preceding .. 1 preceding),
    # the next one over the reversed order: Spark evaluates a growing frame
    # incrementally, while a shrinking "following" frame is re-aggregated
    # for every row.
    w = Window.partitionBy("file_id", "_b").orderBy("line_no")
    wr = Window.partitionBy("file_id", "_b").orderBy(F.col("line_no").desc())
    d = d.withColumn("_prev", F.last(hit, ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))) \
        .withColumn("_next", F.last(hit, ignorenulls=True).over(wr.rowsBetween(Window.unboundedPreceding, -1)))
    # Block summary: first and last ZIP line of every block (null when the
    # block has none); a window over the blocks of a file carries them on.
    # It has one row per block, so even a bulk file's window is small.
    s = d.groupBy("file_id", "_b").agg(F.max(hit).alias("_last"), F.min(hit).alias("_first"))
    wb = Window.partitionBy("file_id").orderBy("_b")
    wbr = Window.partitionBy("file_id").orderBy(F.col("_b").desc())
    s = s.withColumn("_bprev", F.last("_last", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1))) \
        .withColumn("_bnext", F.last("_first", ignorenulls=True).over(wbr.rowsBetween(Window.unboundedPreceding, -1))) \
        .select("file_id", "_b", "_bprev", "_bnext")
    j = d.join(s, ["file_id", "_b"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_bprev"))
    nxt = F.coalesce(F.col("_next"), F.col("_bnext"))
    dp = F.col("line_no") - prev["line_no"]
    dn = nxt["line_no"] - F.col("line_no")
    pick = F.when(prev.isNull(), nxt["zip"]).when(nxt.isNull(), prev["zip"]) \
        .when(dp <= dn, prev["zip"]).otherwise(nxt["zip"])
    filled = F.col("zip").isNull() & pick.isNotNull()
    return j.select(*KEY, F.coalesce(F.col("zip"), pick).alias("zip"), filled.alias("filled"))


# ------------------------------------------------------ full enrichment

ENRICH_INPUTS = ["owner_full_name", "property_address", "property_city", "property_state_name_short_code",
                 "property_zip_code", "mail_street_address", "mail_city", "mail_state_name_short_code",
                 "mail_zip_code", "dateofbirth"]


def match_key(*texts: str) -> Column:
    """16 bytes that stand for several text columns in an equality join; null if one of them is null."""
    return F.unhex(F.md5(F.concat(*[part for t in texts for part in (F.length(t).cast("string"), F.lit(":"), F.col(t))])))


def own_match_key(*texts: str) -> Column:
    """``match_key`` of a row that looks for its match. Without one it gets 8
    bytes that match nothing, so that such rows don't meet in a single task."""
    return F.coalesce(match_key(*texts), F.unhex(F.lpad(F.hex(F.xxhash64(*KEY)), 16, "0")))


def enrich_keys(keys: DataFrame, zips: DataFrame, persons: DataFrame, props: DataFrame,
                as_of="2026-01-01", keep: tuple = tuple(KEY)) -> DataFrame:
    """The columns ``keep`` of the leads and what is looked up for them.

    The ZIP table is broadcast (checked size) for both ZIP columns; the two
    caches are reduced to their latest answer per key, so no look-up changes
    the number of rows and one that a caller doesn't read is left out. Leads are
    moved once per cache, with a short key for each instead of names and addresses.
    """
    from leadspark.functions.text import is_blank
    zc = bounded_broadcast(zips.select("zip", "lat", "lng", *ZIP_MEASURES))
    pz = zc.select(F.col("zip").alias("property_zip5"), F.col("lat").alias("_plat"), F.col("lng").alias("_plng"),
                   *ZIP_MEASURES)
    mz = zc.select(F.col("zip").alias("mail_zip5"), F.col("lat").alias("_mlat"), F.col("lng").alias("_mlng"))
    l = keys.withColumn("property_zip5", X.zip5("property_zip_code")) \
        .withColumn("mail_zip5", X.zip5("mail_zip_code")) \
        .withColumn("full_name_missing", is_blank("owner_full_name")) \
        .withColumns({"_street": X.title_case("property_address"),
                      "_pa": norm_key("property_address"), "_pc": norm_key("property_city"),
                      "_ps": norm_key("property_state_name_short_code"),
                      "_ma": norm_key("mail_street_address"), "_mc": norm_key("mail_city"),
                      "_ms": norm_key("mail_state_name_short_code")}) \
        .withColumns({"_person": own_match_key("owner_full_name", "_street"),
                      "_property": own_match_key("_pa", "_pc", "_ps", "property_zip5"),
                      "_mail": own_match_key("_ma", "_mc", "_ms", "mail_zip5"),
                      "_file_age": age_from_yyyymm("dateofbirth", as_of)})
    per = latest_person(persons.withColumn("_person", match_key("full_name", "street")), by=("_person",)).select(
        "_person", F.lit(True).alias("_phit"), *[F.col(c).alias(f"person_{c}") for c in PERSON_FIELDS])
    l = l.join(per, "_person", "left") \
        .withColumn("person_matched", F.coalesce(F.col("_phit"), F.lit(False)))
    flags = address_flags("person_results")
    l = l.withColumn("currently_lives", flags["currently_lives"]) \
        .withColumn("verification_failed", flags["verification_failed"])
    l = l.join(property_facts(props, False, "_property", "_pf"), "_property", "left") \
        .join(property_facts(props, True, "_mail", "_mf"), "_mail", "left")
    found = F.coalesce("_pf", "_mf")
    l = l.withColumns({"matched_as": F.when(F.col("_pf").isNotNull(), "property").when(F.col("_mf").isNotNull(), "mail"),
                       "use_group": found["use_group"], "property_last_sale_price": found["price"],
                       "property_year_built": found["year"], "mortgage_amount": found["mortgage"]})
    # ZIP facts come last, so that they don't travel through the joins above.
    l = l.join(pz, "property_zip5", "left").join(mz, "mail_zip5", "left") \
        .withColumn("dist_km", haversine("_mlat", "_mlng", "_plat", "_plng", EARTH_RADIUS_KM))
    file_age = F.col("_file_age")
    person_age = F.when(F.col("person_matched"),
                        age_from_yyyymm(F.substring("person_date_of_birth", 1, 6), as_of))
    l = l.withColumn("age", F.coalesce(file_age, person_age)) \
        .withColumn("age_source", F.when(file_age.isNotNull(), "file")
                    .when(person_age.isNotNull(), "person").otherwise("Unknown"))
    return l.select(*keep, *ENRICHED_COLUMNS)


ENRICHED_COLUMNS = [
    "mail_zip5", "property_zip5", "full_name_missing", "population", "density", "age_median",
    "divorced", "family_dual_income", "income_household_median", "home_value", "education_some_college",
    "dist_km", "person_gender", "person_date_of_birth", "person_date_of_death", "person_education",
    "person_household_income", "person_results", "person_matched", "currently_lives",
    "verification_failed", "matched_as", "use_group", "property_last_sale_price", "property_year_built",
    "mortgage_amount", "age", "age_source"]


def enrich_rows(leads: DataFrame, zips: DataFrame, persons: DataFrame, props: DataFrame,
                as_of="2026-01-01") -> DataFrame:
    """Every lead row with normalised ZIPs, ZIP measures, ZIP distance,
    latest person and property answers, address flags and age.

    Rows carry what the caller reads of them through the look-ups, so they
    needn't be found again afterwards, and rows that share a key but differ in
    content each get their own answers.
    """
    return enrich_keys(leads, zips, persons, props, as_of, keep=tuple(leads.columns))


def enrich_report(leads: DataFrame, zips: DataFrame, persons: DataFrame, props: DataFrame,
                  as_of="2026-01-01") -> DataFrame:
    """Enrichment columns for every lead row, computed on the narrow
    projection of all rows (no join back to the wide rows is needed)."""
    e = enrich_keys(leads.select(*KEY, *ENRICH_INPUTS), zips, persons, props, as_of)
    return e.select(*ENRICHED_REPORT_COLUMNS)


ENRICHED_REPORT_COLUMNS = ["file_id", "line_no", "property_zip5", "density", "person_matched",
                           "matched_as", "dist_km", "age", "age_source"]


def write_enriched(enriched: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the enriched table partitioned by file. No repartition by file
    first: every task writes its own part of each file's folder, so a bulk
    file does not funnel through one writer."""
    enriched.write.mode(mode).partitionBy("file_id").parquet(path)
