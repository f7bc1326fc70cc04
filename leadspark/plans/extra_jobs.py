"""Mapping, billing-run, batch-scoring, look-alike and lead-generation jobs."""

from __future__ import annotations

import math
import uuid
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.functions.text import zip5
from leadspark.operators import geo as G
from leadspark.operators import ledger as L
from leadspark.operators import mapping as MP
from leadspark.operators import model_store as MS
from leadspark.operators import models as M
from leadspark.operators import similarity as SIM
from leadspark.operators import stats as ST
from leadspark.operators.ordering import number_rows
from leadspark.session import checkpoint_root, scratch_path
from leadspark.sources.tables import Tables, new_folder

KEY = ["file_id", "line_no"]


def map_upload_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return MP.map_upload_columns(t.upload_lines, MP.file_profiles(t.upload_files, t.accounts))


def required_columns_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return MP.required_columns_check(map_upload_columns(spark, base_dir))


def roi_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.roi_funnel(Tables(spark, base_dir).accounts)


def deduct_credits(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.deduct_credits(t.upload_files, t.accounts, t.price_tiers)


def monthly_billing_run(spark: SparkSession, base_dir: str, year: int = 2025, month: int = 6,
                        out_dir: str | None = None) -> DataFrame:
    """The month's account updates, stored in a new folder (below ``out_dir`` if given)."""
    t = Tables(spark, base_dir)
    run = L.monthly_billing_run(t.accounts, t.upload_files, t.payments, t.price_tiers, year, month)
    path = new_folder(spark, "billing_run", out_dir)
    L.write_billing_run(run, path, year, month)
    return spark.read.parquet(path).select(*run.columns)


def industry_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return MS.with_industry(t.leads, t.upload_files, t.accounts)


def publish_industry_models(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Train and publish one response model per industry, and score the leads held out.

    Every fifth line of a file is held out of training. The probabilities come
    from the published models as a later scoring run reads them.
    """
    store = store or scratch_path(spark, f"industry-models-{uuid.uuid4().hex}")
    leads = MS.split_by_industry(industry_leads(spark, base_dir).where("inquiry is not null"))
    held_out = F.col("line_no") % 5 == 0
    version = MS.publish(spark, MS.fit_industry_models(leads.where(~held_out)), store)
    return MS.score_by_industry(leads.where(held_out), MS.load_models(spark, version)).select("industry", *KEY, "p")


def batch_scoring(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Score all leads with the stored model of their industry.

    Nothing is trained if ``store`` holds published models. Without ``store``,
    each table folder has one of its own in the shared checkpoint folder.
    """
    store = store or scratch_path(spark, f"industry-models-{zlib.crc32(base_dir.encode()):08x}")
    leads = MS.split_by_industry(industry_leads(spark, base_dir))
    scored = MS.score_by_industry(leads, MS.stored_models(spark, store, lambda: MS.fit_industry_models(leads)))
    return scored.select(*KEY, "industry", "p", F.floor(F.col("p") * 100).cast("int").alias("score"),
                         F.when(F.col("p") >= 0.5, "CONTACT").otherwise("DO_NOT_CONTACT").alias("predicted"))


def noise_controls(spark: SparkSession, base_dir: str, seed: int = 7, file_id: str | None = None) -> DataFrame:
    """Control rows of every file, or of ``file_id`` only."""
    return SIM.noise_controls(SIM.file_vectors(Tables(spark, base_dir).leads, file_id)[0], seed)


def lookalike_sort(spark: SparkSession, base_dir: str, seed: int = 7, file_id: str | None = None) -> DataFrame:
    """For every file (or ``file_id`` only), controls are added to its leads,
    similarity to its responders is measured, the measure that best separates
    real from generated rows is chosen, and real rows are scored on it
    (closer = higher)."""
    checkpoint_root(spark)
    test, train = SIM.file_vectors(Tables(spark, base_dir).leads, file_id)
    # Checkpoints cut the lineage between the stages of this job, so each
    # stage's statistics are planned over a stored table, not re-derived.
    rows = SIM.noise_controls(test, seed).checkpoint()
    train = train.select(*KEY, "vec").checkpoint()
    stats = SIM.similarity_stats(rows.select(*KEY, "vec", "is_generated"), train,
                                 carry=("is_generated",), by=("file_id",)).checkpoint()
    best = SIM.best_measure(stats).groupBy("file_id").agg(
        F.min(F.struct((-F.col("real_pct")).alias("worst"), "measure"))["measure"].alias("measure"))
    real = stats.filter(~F.col("is_generated")).join(best, "file_id", "left")
    closeness = F.when(F.col("measure") == "cos_avg", F.col("cos_avg")).when(
        F.col("measure") == "man_avg", -F.col("man_avg")).otherwise(-F.col("euc_avg"))
    return SIM.lookalike_score(real.withColumn("_m", closeness), "_m", by=("file_id",), carry=("measure",)) \
        .select(*KEY, "score", "measure")


def build_lead_generation_model(spark: SparkSession, base_dir: str, file_id: str | None = None,
                                top: int = G.TOP_ZIPS) -> DataFrame:
    """Lead-generation models of all customer files (or of ``file_id`` only),
    one row each: ZIP clusters, responder density, conversion likelihood
    within clusters, the ranked target ZIP list and purchase criteria."""
    t = Tables(spark, base_dir)
    checkpoint_root(spark)
    own = t.leads if file_id is None else t.leads.filter(F.col("file_id") == file_id)
    keep = G.clean_zip_table(t.zip_ref).select("zip")
    clusters = M.zip_clusters(t.zip_ref.join(keep, "zip", "left_semi")).select("zip", "cluster")
    located = G.located_zips(t.zip_ref, clusters).checkpoint()
    plain = plain_sums(located).checkpoint()
    hopeful = hopeful_zips(plain, top)
    if hopeful is None:
        probs = file_probability(located, own, plain)
        middle = probs.groupBy("file_id").agg(F.percentile("prob", 0.5).alias("_median"))
        # A ZIP without a likelihood takes the file's median.
        ranked = middle.crossJoin(keep).join(probs, ["file_id", "zip"], "left") \
            .withColumn("prob", F.coalesce("prob", "_median"))
    else:
        ranked = keep.join(file_probability(located, own, plain, hopeful), "zip")
    ranked = number_rows(ranked.select("file_id", "zip", "prob"), ["file_id"],
                         [F.col("prob").desc(), F.col("zip").asc()], name="rank")
    target = ranked.filter(F.col("rank") <= top).groupBy("file_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "zip"))), lambda s: s["zip"]).alias("target_zips"))
    return ST.lead_criteria(own).join(target, "file_id", "left")


def plain_sums(z: DataFrame) -> DataFrame:
    """What ``G.conversion_probability`` adds up for each ZIP (``zip_a``) where nobody has responded."""
    near = F.min(F.when(F.col("d") > 0, F.col("d")))
    return G._pairs(z).groupBy("zip_a").agg(F.sum(F.when(F.col("d") > 0, 1 / F.col("d"))).alias("_s"),
                                            F.count_if(F.col("d") == 0).alias("_n0"), near.alias("_dmin"))


def hopeful_zips(plain: DataFrame, top: int) -> DataFrame | None:
    """The ZIPs that can be among the ``top`` of any file, or None if all can.

    Responders raise a ZIP's likelihood by a factor of exp(DENSITY_WEIGHT) at
    most. A ZIP that this factor doesn't lift to the plain likelihood of the
    ``top``-th ZIP therefore stays behind ``top`` others in every file. So does
    one without a likelihood, which takes the file's median, if the plain
    median stays below in the same way.
    """
    value = F.coalesce("_s", F.lit(0.0)) + F.col("_n0") / F.col("_dmin")
    plain = plain.select(F.col("zip_a").alias("zip"), value.alias("_plain")).filter(F.col("_plain").isNotNull())
    best = plain.orderBy(F.desc("_plain")).limit(top).agg(F.count(F.lit(1)).alias("n"), F.min("_plain").alias("last")).first()
    median = plain.agg(F.percentile("_plain", 0.5)).first()[0]
    raised = math.exp(G.DENSITY_WEIGHT) * (1 + 1e-6)  # a little more, as sums are rounded
    if best.n < top or median * raised >= best.last:
        return None
    return plain.filter(F.col("_plain") * raised >= best.last).select("zip")


def file_probability(z: DataFrame, leads: DataFrame, plain: DataFrame | None = None, among: DataFrame | None = None) -> DataFrame:
    """``G.conversion_probability`` for each file's own responders: ``file_id``,
    ``zip``, ``prob``. Distances are summed once for all files (``plain``, from
    ``plain_sums``); a file adds only what its responders' ZIPs weigh above 1.
    With ``among``, only its ZIPs are returned."""
    base = plain_sums(z) if plain is None else plain
    if among is not None:
        base = base.join(among.withColumnRenamed("zip", "zip_a"), "zip_a", "left_semi")
    dens = leads.filter(F.col("inquiry") == 1).select("file_id", zip5("property_zip_code").alias("zip_b")) \
        .filter(F.col("zip_b").isNotNull()).groupBy("file_id", "zip_b").agg(F.count(F.lit(1)).alias("_c"))
    dens = dens.join(dens.groupBy("file_id").agg(F.sum("_c").alias("_all")), "file_id")
    more = F.exp(F.lit(G.DENSITY_WEIGHT) * F.col("_c") / F.col("_all")) - 1
    added = G._pairs(z, among=among).join(dens.select("file_id", "zip_b", more.alias("_w")), "zip_b").groupBy("file_id", "zip_a").agg(
        F.sum(F.when(F.col("d") > 0, F.col("_w") / F.col("d"))).alias("_more"),
        F.sum(F.when(F.col("d") == 0, F.col("_w"))).alias("_more0"))
    rows = leads.select("file_id").distinct().crossJoin(base).join(added, ["file_id", "zip_a"], "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0.0))
    prob = zero("_s") + zero("_more") + (F.col("_n0") + zero("_more0")) / F.col("_dmin")
    return rows.select("file_id", F.col("zip_a").alias("zip"), prob.alias("prob"))


def bucket_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vendor bucket codes of each lead order's purchase criteria: the
    ordering account's age inter-quartile range (age buckets, gaps filled)
    and its most common income bands (income buckets, distinct)."""
    t = Tables(spark, base_dir)
    files = t.upload_files.dropDuplicates(["file_id"]).select("file_id", "email")
    crit = ST.lead_criteria(t.leads).join(files, "file_id")
    per_acc = crit.groupBy("email").agg(F.min("age_q1").alias("age_lo"), F.max("age_q3").alias("age_hi"),
                                        F.array_distinct(F.flatten(F.collect_list("incomes"))).alias("incomes"))
    o = t.lead_orders.select("order_id", "email").join(per_acc, "email", "left")
    inc = F.transform("incomes", lambda b: G.income_band_range(b))
    inc_codes = F.array_distinct(F.flatten(F.transform(
        F.filter(inc, lambda r: r.isNotNull()),
        lambda r: F.split(G.bucket_codes(r["lo"], r["hi"], G.INCOME_BUCKETS, False), "-"))))
    return o.select("order_id", "email",
                    G.bucket_codes("age_lo", "age_hi", G.AGE_BUCKETS, True).alias("age_codes"),
                    F.array_join(F.array_sort(F.transform(F.filter(inc_codes, lambda c: c != ""),
                                                          lambda c: c.cast("int"))), "-").alias("income_codes"))


def address_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    from leadspark.operators import addresses as A
    return A.address_parts(Tables(spark, base_dir).leads)


def gender_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    from leadspark.operators import addresses as A
    t = Tables(spark, base_dir)
    return A.gender_fill(t.leads, t.person_cache)


def response_model_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out metrics of the response model (label-independent hold-out)."""
    leads = Tables(spark, base_dir).leads
    _, scored = M.train_response_model(leads, keep_label=True)
    return M.classifier_metrics(scored)
