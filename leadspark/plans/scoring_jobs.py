"""Rule scoring jobs and the end-to-end upload scoring job."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.functions.scores import equity_score
from leadspark.operators import calibration as C
from leadspark.operators import enrich as E
from leadspark.operators import ledger as L
from leadspark.operators import model_store as MS
from leadspark.operators import models as M
from leadspark.operators import names as N
from leadspark.operators import quality as Q
from leadspark.operators import rules as R
from leadspark.operators import sampling as S
from leadspark.operators.common import bounded_broadcast, norm_key
from leadspark.session import checkpoint_root, scratch_path
from leadspark.sources.tables import Tables

KEY = ["file_id", "line_no"]
AS_OF_YEAR = 2026


def _inputs(spark: SparkSession, base_dir: str, as_of_year: int = AS_OF_YEAR, leads: DataFrame | None = None) -> DataFrame:
    """What the rules read of all leads, or of ``leads`` with further columns."""
    t = Tables(spark, base_dir)
    leads = t.leads if leads is None else leads
    return R.rule_inputs(E.enrich_rows(R.own_facts(leads), t.zip_ref, t.person_cache, t.property_cache), as_of_year)


def real_estate_score(spark: SparkSession, base_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    return R.real_estate_score(_inputs(spark, base_dir, as_of_year)).select(*KEY, "score")


def solar_rule_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.solar_score(_inputs(spark, base_dir)).select(*KEY, "demo_score", "roof_score", "score")


def demographic_rules_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.demographic_score(_inputs(spark, base_dir)).select(*KEY, "demo_score")


def roofing_qualification_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.roofing_flags(_inputs(spark, base_dir))


def roofing_qualification_points(spark: SparkSession, base_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    return R.roofing_points(_inputs(spark, base_dir, as_of_year))


def qualification_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.qualification_summary(roofing_qualification_points(spark, base_dir))


def blended_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Demographic points, finance points against the responders' quartiles
    and the solar score in one score per lead."""
    x = R.demographic_score(_inputs(spark, base_dir)).withColumnRenamed("demo_score", "demographic")
    x = R.solar_score(x).withColumnRenamed("score", "solar_score")
    t = Tables(spark, base_dir)
    x = S.quartile_score(x, t.leads.filter(F.col("inquiry") == 1), keep_columns=True, name="finance_score",
                         test_stats=t.leads)
    return x.select(*KEY, "demographic", "finance_score", "solar_score",
                    R.blended_score("demographic", "finance_score", "solar_score").alias("score"))


def ordinal_encoding(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.ordinal_encoding(Tables(spark, base_dir).leads)


def entity_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.entity_classification(Tables(spark, base_dir).leads)


def split_owners(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and second owner of every lead, by word odds from leads and cached persons."""
    t = Tables(spark, base_dir)
    return N.split_owners(t.leads, N.learn_word_odds(t.leads, t.person_cache))


def majority_name_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return N.majority_name_order(Tables(spark, base_dir).leads)


def score_recalibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline scores, shifted per file until 30 to 75 % lie above 100."""
    leads = Tables(spark, base_dir).leads
    s = leads.select(*KEY, equity_score("equity_percent").alias("score"))
    s = s.withColumn("predicted", F.when(F.col("score") > 100, "CONTACT").otherwise("DO_NOT_CONTACT"))
    r = C.recalibrate(s)
    return r.select(*KEY, "score", "predicted", F.col("recalibrated").cast("int").alias("recalibrated"), "shift", "in_band")


def score_uploaded_file(spark: SparkSession, base_dir: str, as_of_year: int = AS_OF_YEAR,
                        store: str | None = None) -> DataFrame:
    """The main job over every mapped lead file.

    Enrich the leads and score each file by the rules of its owner's industry.
    Files outside the accepted band get their labels from the response model
    published in ``store`` and are recalibrated; only a store without a model is
    filled first (by default one per table folder, in the checkpoint folder). Every row carries its delivery position and its file's
    confidence, share below the industry's threshold and gate result
    (``passes``, ``reason``); only files that pass should be delivered.
    """
    t = Tables(spark, base_dir)
    owners = t.upload_files.select("file_id", "email").dropDuplicates(["file_id"])
    prof = bounded_broadcast(t.industry_profiles.select(norm_key("industry").alias("_ik"), "industry", "threshold",
                                                        "skip_check"))
    acc = t.accounts.select("email", norm_key("industry_type").alias("_ik")).join(prof, "_ik", "left")
    files = owners.join(acc, "email", "left").select(
        "file_id", F.lower(F.coalesce("industry", F.lit(""))).alias("industry"),
        F.coalesce("threshold", F.lit(100)).alias("threshold"), F.coalesce("skip_check", F.lit(False)).alias("skip_check"))
    checkpoint_root(spark)
    store = store or scratch_path(spark, f"response-model-{zlib.crc32(base_dir.encode()):08x}")
    model = MS.stored_models(spark, store, lambda: {"all": M.train_response_model(t.leads)[0]})["all"]
    # The model reads the leads alone. Applied before the look-ups, its inputs needn't travel through them.
    x = R.solar_score(_inputs(spark, base_dir, as_of_year, M.with_probability(model, t.leads))).withColumnRenamed("score", "solar_score")
    x = R.real_estate_score(x, name="sale_score").join(files.select("file_id", "industry"), "file_id", "left")
    score = (F.when(F.col("industry").contains("roof"), R.points(R.ROOFING_RULES, base=100))
             .when(F.col("industry").contains("solar"), F.col("solar_score") * 2)
             .otherwise(F.col("sale_score")))
    # The scored rows feed the acceptance check, the model labels and the
    # recalibration; a checkpoint stores them once instead of re-running
    # enrichment and rules in every branch.
    x = x.select(*KEY, F.round(score, 0).cast("int").alias("rule_score"), "p", "full_name_missing", "dist_km", "person_matched",
                 "person_date_of_birth", "currently_lives", "verification_failed").checkpoint()
    good = Q.score_acceptance_check(x.select("file_id", F.col("rule_score").alias("score"))).select("file_id", "good")
    x = x.join(good, "file_id", "left")
    contact = F.when(F.col("good"), F.col("rule_score") > 100).otherwise(F.coalesce("p", F.lit(0.0)) >= Q.CONTACT_THRESHOLD)
    x = x.withColumn("predicted", F.when(contact, "CONTACT").otherwise("DO_NOT_CONTACT"))
    r = C.recalibrate(x.select(*KEY, F.col("rule_score").alias("score"), "predicted", "good",
                               "full_name_missing", "dist_km", "person_matched", "person_date_of_birth",
                               "currently_lives", "verification_failed"))
    r = r.withColumn("final_score", F.col("recalibrated").cast("int")).checkpoint()
    scores = r.join(files, "file_id", "left").groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"), F.first("skip_check").alias("skip"), F.max((~F.col("good")).cast("int")).alias("ml_calls"),
        (100 * F.avg((F.col("final_score") < F.coalesce("threshold", F.lit(100))).cast("double"))).alias("pct_below"))
    gate = scores.join(Q.confidence_score(r).select("file_id", "score"), "file_id") \
        .withColumn("confidence", F.col("score") - 10 * F.col("ml_calls"))
    passes, reason = L.acceptance(F.col("confidence"), F.col("pct_below"), F.col("rows"), F.coalesce("skip", F.lit(False)))
    gate = gate.select("file_id", "confidence", "pct_below", passes.alias("passes"), reason.alias("reason"))
    delivered = Q.delivery_order(r.select(*KEY, F.col("final_score").alias("score"), "predicted", "shift", "in_band"),
                                 t.upload_files, min_status=0, carry=("predicted", "shift", "in_band"))
    return delivered.join(gate, "file_id", "left").select(
        *KEY, "score", "predicted", "pos", "shift", "in_band", "confidence", "pct_below", "passes", "reason")
