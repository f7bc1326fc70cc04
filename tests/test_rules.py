"""Rule sets: hand-computed leads, and every rule gives points somewhere."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadspark.operators import rules as R
from leadspark.plans import scoring_jobs
from leadspark.sources.tables import Tables

INPUTS = {
    "owner_full_name": "string", "owner_occupied": "string", "absentee_owner": "string", "do_not_mail": "string",
    "deceased": "string", "person_date_of_death": "string", "currently_lives": "boolean", "verification_failed": "boolean",
    "phone1": "string", "phone2": "string", "property_type": "string", "property_address": "string",
    "mail_street_address": "string", "last_sale_date": "date", "year_built": "int", "property_year_built": "int",
    "market_price": "double", "last_sale_price": "double", "equity_percent": "double", "dist_km": "double", "age": "int",
    "living_area_sqft": "double", "num_bedrooms": "int", "ownrent": "string", "householdincome": "string",
    "lengthofresidence": "string", "presenceofchildren": "string", "householdsize": "int"}
# Made-up owner of a house with everything known.
ANN = {"owner_full_name": "Ann Lee", "owner_occupied": "Y", "property_type": "SFR", "property_address": "1 Oak St",
       "mail_street_address": "1 Oak St", "last_sale_date": dt.date(2014, 5, 1), "year_built": 1982, "market_price": 300000.0,
       "last_sale_price": 150000.0, "equity_percent": 60.0, "dist_km": 0.0, "age": 50, "living_area_sqft": 2000.0,
       "num_bedrooms": 3, "ownrent": "Definite Owner", "householdincome": "$80K-$99K", "lengthofresidence": "6-10 years",
       "presenceofchildren": "Y", "householdsize": 4}


def leads(spark, *changes):
    rows = [("f", i, *[(ANN | change).get(c) for c in INPUTS]) for i, change in enumerate(changes)]
    schema = "file_id string, line_no long, " + ", ".join(f"{c} {t}" for c, t in INPUTS.items())
    return R.rule_inputs(spark.createDataFrame(rows, schema), 2026)


def by_line(df, column):
    return [r[column] for r in df.orderBy("line_no").collect()]


def test_real_estate_score(spark):
    x = leads(spark, {}, {"do_not_mail": "Y"}, {"owner_occupied": "N", "absentee_owner": "X", "dist_km": 500.0}, {"age": None})
    # 100, lives there -25, near -15, equity +10, 12 years +20, doubled price +20, age 50 +0
    assert by_line(R.real_estate_score(x), "score") == [110, -90, 110 + 25 + 40 + 65, 110]


def test_solar_and_demographic_score(spark):
    x = leads(spark, {}, {"ownrent": "Probable Renter"}, {"property_type": "Condo"}, {"do_not_mail": "yes"}, {"deceased": "Y"})
    # household 30 + 25 + 20 + 15 + 10; roof: 44 % 25 = 19 years 10, size 40, own roof 20
    assert by_line(R.solar_score(x), "score") == [0.7 * 100 + 0.3 * 70, 0.0, 0.0, 0.0, 91.0]
    assert by_line(R.demographic_score(x), "demo_score") == [80.0, 0.0, 80.0, 0.0, -120.0]


def test_roofing_qualification(spark):
    x = leads(spark, {}, {"owner_full_name": "City of Alder"}, {"property_address": "1 Oak St Apt 4"}, {"verification_failed": True},
              {"property_type": "Vacant Land"}, {"mail_street_address": "P.O. Box 9", "living_area_sqft": 800.0, "equity_percent": 5.0})
    got = R.roofing_points(x)
    assert by_line(got, "disqualified_by") == [None, "public_entity", "apartment", "address_verification", "property_use", None]
    assert by_line(got, "points") == [30 + 20 + 20 + 10 + 20 + 20 + 20 + 10 + 15 + 15, 0, 0, 0, 0, 180 - 15 - 20 - 20]
    assert by_line(got, "is_qualified") == [True, False, False, False, False, True]
    flags = by_line(R.roofing_flags(x), "is_qualified")
    assert flags[0] and not flags[1]
    summary = R.qualification_summary(got).first()
    assert summary.rows == 6 and summary.median_points == 0 and summary.rule_failure_pct["equity_percent"] == 50.0


@pytest.mark.parametrize("rules", [R.REAL_ESTATE_RULES, R.ROOFING_RULES, R.ROOF_RULES, R.SOLAR_HOUSEHOLD_RULES,
                                   R.DEMOGRAPHIC_RULES, R.QUALIFICATION_RULES])
def test_every_rule_tells_leads_apart(spark, sf001, rules):
    rows = R.with_usual_kind(scoring_jobs._inputs(spark, sf001))
    kinds = rows.agg(*[F.count_distinct(rule.column()).alias(rule.name) for rule in rules]).first().asDict()
    assert min(kinds.values()) > 1, kinds


def test_answer_codes(spark):
    x = spark.createDataFrame([("Male",), ("female",), ("m",), ("U",), (None,)], "demo_gender string")
    assert [r[0] for r in x.select(R.answer_code("demo_gender")).collect()] == [2, 1, 2, 0, 0]


def test_scored_uploads_carry_the_gate(spark, sf0001):
    got = scoring_jobs.score_uploaded_file(spark, sf0001)
    t = Tables(spark, sf0001)
    assert got.count() == t.leads.join(t.upload_files, "file_id", "left_semi").count()
    rows = got.select("file_id", "passes", "reason", "confidence").distinct().collect()
    assert all(r.passes == (r.reason is None) for r in rows) and len({r.file_id for r in rows}) == len(rows)


def test_model_inputs_stay_out_of_lookups(spark, sf0001, monkeypatch):
    class Seen(Exception):
        pass

    def look_up(leads, *caches):
        raise Seen(leads.columns)

    monkeypatch.setattr(scoring_jobs.MS, "stored_models", lambda *args: {"all": None})
    monkeypatch.setattr(scoring_jobs.M, "with_probability", lambda model, rows: rows.withColumn("p", F.lit(0.5)))
    monkeypatch.setattr(scoring_jobs.E, "enrich_rows", look_up)
    with pytest.raises(Seen) as seen:
        scoring_jobs.score_uploaded_file(spark, sf0001)
    assert "p" in seen.value.args[0]
