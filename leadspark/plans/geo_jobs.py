"""ZIP geography, lead-order and look-alike similarity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.operators import geo as G
from leadspark.operators import isolation as IS
from leadspark.operators import similarity as SIM
from leadspark.sources.tables import Tables


def clean_zip_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.clean_zip_table(Tables(spark, base_dir).zip_ref)


def cluster_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.cluster_distances(Tables(spark, base_dir).zip_ref)


def zip_density(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.zip_density(Tables(spark, base_dir).leads)


def conversion_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return G.conversion_probability(t.zip_ref, G.zip_density(t.leads))


def rank_zips(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return G.rank_zips(t.zip_ref, G.conversion_probability(t.zip_ref, G.zip_density(t.leads)))


def place_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.place_dimension(Tables(spark, base_dir).zip_ref)


def places_to_zips(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    t = Tables(spark, base_dir)
    return G.places_to_zips(t.lead_orders, t.zip_ref, seed)


def lead_availability(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return G.lead_availability(t.lead_orders, t.leads)


def greedy_zip_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return G.greedy_zip_fill(t.lead_orders, t.leads, t.zip_ref)


def _lookalike_files(leads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Test = the largest file's rows; train = responders of the second
    largest file (ties by file_id). Both carry the scaled ``vec``."""
    sizes = SIM.files_by_size(leads)
    first = sizes.filter(F.col("size_rank") == 1).select("file_id").scalar()
    second = sizes.filter(F.col("size_rank") == 2).select("file_id").scalar()
    v = leads.withColumn("vec", SIM.lead_vector())
    return v.filter(F.col("file_id") == first), v.filter((F.col("file_id") == second) & (F.col("inquiry") == 1))


def similarity_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    test, train = _lookalike_files(Tables(spark, base_dir).leads)
    return SIM.similarity_stats(test, train)


def lookalike_score_map(spark: SparkSession, base_dir: str) -> DataFrame:
    return SIM.lookalike_score(similarity_stats(spark, base_dir), "euc_avg")


def outlier_flag(spark: SparkSession, base_dir: str, file_id: str | None = None) -> DataFrame:
    """Leads of every file (or of ``file_id`` only) that are unlike its responders."""
    return SIM.centroid_outliers(*SIM.file_vectors(Tables(spark, base_dir).leads, file_id))


def isolation_outliers(spark: SparkSession, base_dir: str, file_id: str | None = None) -> DataFrame:
    """Leads of every file (or of ``file_id`` only) whose mix of values is rare among its responders."""
    return IS.isolation_outliers(*SIM.file_vectors(Tables(spark, base_dir).leads, file_id))
