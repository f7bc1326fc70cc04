"""Jobs on cached service answers, CRM contacts, owners and promotions. Jobs
that store a table write it to a new folder (below ``out_dir`` if given) and
return the stored rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.operators import drift as D
from leadspark.operators import ledger as L
from leadspark.operators import owners as O
from leadspark.operators import services as S
from leadspark.sources.tables import Tables, deliver_by, new_folder, write_table


def account_promotions(spark: SparkSession, base_dir: str, as_of="2025-06-15") -> DataFrame:
    t = Tables(spark, base_dir)
    return L.account_promotions(t.accounts, t.promos, as_of)


def business_append(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return S.business_append(t.leads, t.business_registry)


def building_insights_append(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return S.building_insights_append(t.leads, t.service_cache)


def owner_age_append(spark: SparkSession, base_dir: str, as_of="2026-01-01") -> DataFrame:
    t = Tables(spark, base_dir)
    return S.owner_age_append(t.leads, t.upload_files, t.accounts, t.person_cache, t.service_cache, as_of)


def crm_contact_enrichment(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Enriched contacts, stored as one upload per account and platform."""
    t = Tables(spark, base_dir)
    rows = S.crm_contact_enrichment(t.crm_contacts, t.service_cache)
    uploads = rows.withColumn("upload", F.concat_ws("\n", "email", "platform"))
    return deliver_by(uploads, "upload", new_folder(spark, "crm_uploads", out_dir)).drop("upload")


def owner_identity_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.owner_identity_groups(Tables(spark, base_dir).leads)


def account_lead_master(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The master lead lists of all accounts, stored as one table."""
    t = Tables(spark, base_dir)
    return write_table(O.account_lead_master(t.leads, t.upload_files), new_folder(spark, "lead_master", out_dir))


def feature_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.feature_drift(Tables(spark, base_dir).leads)
