"""Per-lead cleaning jobs and raw upload parsing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadspark.operators import hygiene as H
from leadspark.sources import upload_lines as U
from leadspark.sources.tables import Tables


def _leads(spark, base_dir):
    return Tables(spark, base_dir).leads


def _lines(spark, base_dir):
    return Tables(spark, base_dir).upload_lines


def zip_normalise(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.zip_normalise(_leads(spark, base_dir))


def state_abbrev(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.state_abbrev(_leads(spark, base_dir))


def clean_owner_name(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.clean_owner_name(_leads(spark, base_dir))


def name_suffix(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.name_suffix(_leads(spark, base_dir))


def parse_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.parse_flags(_leads(spark, base_dir))


def age_from_birth_month(spark: SparkSession, base_dir: str, as_of="2026-01-01") -> DataFrame:
    return H.age_from_birth_month(_leads(spark, base_dir), as_of)


def derive_property_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.derive_property_flags(_leads(spark, base_dir))


def mode_relative_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.mode_relative_flags(_leads(spark, base_dir))


def missing_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.missing_counts(_leads(spark, base_dir))


def dedupe_leads(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.dedupe_leads(_leads(spark, base_dir))


def drop_sparse_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    return H.drop_sparse_columns(_leads(spark, base_dir))


def normalise_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.header_positions(_lines(spark, base_dir))


def parse_upload_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.parse_cells(_lines(spark, base_dir))


def quarantine_bad_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.quarantine(_lines(spark, base_dir))


def column_valid_data(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.column_valid_data(_lines(spark, base_dir))


def file_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    return U.file_preview(_lines(spark, base_dir))
