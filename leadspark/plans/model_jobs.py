"""Feature statistics, sampling and Bayesian scoring jobs over leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.operators import bayes as B
from leadspark.operators import sampling as S
from leadspark.operators import stats as ST
from leadspark.sources.tables import Tables


def _leads(spark, base_dir):
    return Tables(spark, base_dir).leads


def chi_square_features(spark: SparkSession, base_dir: str) -> DataFrame:
    r = ST.labelled(_leads(spark, base_dir))
    return ST.chi_square(r, ST.DEMOGRAPHIC_FEATURES).select("feature", "chi2", "dof", "p_value")


def cramers_v(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.cramers_v(ST.labelled(_leads(spark, base_dir)), ST.DEMOGRAPHIC_FEATURES)


def phi_coefficient(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.phi_coefficient(ST.labelled(_leads(spark, base_dir)))


def mutual_information(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.mutual_information(ST.labelled(_leads(spark, base_dir)), ST.DEMOGRAPHIC_FEATURES)


def correlation_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.correlation_ratio(ST.labelled(_leads(spark, base_dir)), ST.DEMOGRAPHIC_FEATURES)


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.feature_correlations(ST.labelled(_leads(spark, base_dir)))


def value_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.value_profile(_leads(spark, base_dir))


def lead_criteria(spark: SparkSession, base_dir: str) -> DataFrame:
    return ST.lead_criteria(_leads(spark, base_dir))


def prepare_training_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return S.prepare_training_labels(_leads(spark, base_dir))


def stratified_split(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    return S.stratified_split(ST.labelled(_leads(spark, base_dir)), seed=seed)


def class_balance(spark: SparkSession, base_dir: str, seed: int = 7) -> DataFrame:
    return S.class_balance(ST.labelled(_leads(spark, base_dir)), seed=seed)


def weighted_sample(spark: SparkSession, base_dir: str, n: int = 1000, seed: int = 7) -> DataFrame:
    return S.weighted_sample(_leads(spark, base_dir), n, seed)


def quartile_score(spark: SparkSession, base_dir: str) -> DataFrame:
    leads = _leads(spark, base_dir)
    return S.quartile_score(leads.filter(F.col("inquiry").isNull()), leads.filter(F.col("inquiry") == 1))


def posterior_backoff(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test = B.split_train_test(_leads(spark, base_dir))
    return B.posterior_backoff(test, train)


def posterior_best_subset(spark: SparkSession, base_dir: str) -> DataFrame:
    train, test = B.split_train_test(_leads(spark, base_dir))
    return B.posterior_best_subset(test, train)
