"""Model training, featurising, clustering and text-weight jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.operators import classifiers as C
from leadspark.operators import geo as G
from leadspark.operators import models as M
from leadspark.operators import textsim as TS
from leadspark.sources.tables import Tables


def row_text_tfidf(spark: SparkSession, base_dir: str) -> DataFrame:
    return TS.row_text_tfidf(Tables(spark, base_dir).leads)


def train_response_model(spark: SparkSession, base_dir: str) -> DataFrame:
    _, scored = M.train_response_model(Tables(spark, base_dir).leads)
    return scored


def fit_featuriser(spark: SparkSession, base_dir: str) -> DataFrame:
    _, out = M.fit_featuriser(Tables(spark, base_dir).leads)
    return out


def lead_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.file_kmeans(Tables(spark, base_dir).leads)


def impute_zip_measures(spark: SparkSession, base_dir: str) -> DataFrame:
    z = G.clean_zip_table(Tables(spark, base_dir).zip_ref)
    return M.zip_features(z, ["population", "density", "age_median", "income_household_median", "home_value"])


def zip_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    keep = G.clean_zip_table(t.zip_ref).select("zip")
    return M.zip_clusters(t.zip_ref.join(keep, "zip", "left_semi"))


def cluster_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted ZIP list of every ZIP cluster."""
    from leadspark.operators.files import cluster_members as members
    return members(zip_clusters(spark, base_dir))


def compare_classifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate response models compared on the same held-out leads."""
    return C.compare_classifiers(Tables(spark, base_dir).leads)


def oversample_responders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Made-up responders that balance the labelled leads."""
    return C.oversample_responders(Tables(spark, base_dir).leads)
