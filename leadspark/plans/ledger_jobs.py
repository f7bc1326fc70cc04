"""Ledger, usage and billing jobs over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadspark.operators import ledger as L
from leadspark.sources.tables import Tables


def platform_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.platform_totals(Tables(spark, base_dir).upload_files)


def credits_used(spark: SparkSession, base_dir: str, start="2025-01-01", end="2025-02-01") -> DataFrame:
    return L.credits_used(Tables(spark, base_dir).upload_files, start, end)


def usage_for_month(spark: SparkSession, base_dir: str, year: int = 2025, month: int = 6) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.usage_for_month(t.accounts, t.upload_files, year, month)


def leads_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.leads_by_source(Tables(spark, base_dir).upload_files)


def lifetime_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.lifetime_totals(t.accounts, t.upload_files, t.payments)


def account_rollup(spark: SparkSession, base_dir: str, start="2025-01-01", end="2025-02-01") -> DataFrame:
    t = Tables(spark, base_dir)
    return L.account_rollup(t.accounts, t.upload_files, start, end)


def parent_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.parent_report(t.accounts, t.upload_files)


def account_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.account_tree(Tables(spark, base_dir).accounts)


def referral_report(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.referral_report(t.accounts, t.upload_files)


def customer_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.customer_insights(t.accounts, t.upload_files, t.industry_profiles)


def customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.customer_profile(t.accounts, t.industry_profiles)


def rows_left(spark: SparkSession, base_dir: str, as_of="2025-06-15") -> DataFrame:
    t = Tables(spark, base_dir)
    return L.rows_left(t.accounts, t.upload_files, t.price_tiers, as_of)


def cycle_credits(spark: SparkSession, base_dir: str, as_of="2025-06-15") -> DataFrame:
    t = Tables(spark, base_dir)
    return L.cycle_credits(t.accounts, t.upload_files, as_of)


def rollover_credits(spark: SparkSession, base_dir: str, as_of="2025-06-30", k: int = 2) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.rollover_credits(t.accounts, t.upload_files, t.price_tiers, as_of, k)


def dormant_accounts(spark: SparkSession, base_dir: str, as_of="2025-06-15 00:00:00") -> DataFrame:
    return L.dormant_accounts(Tables(spark, base_dir).accounts, as_of)


def resuming_subscriptions(spark: SparkSession, base_dir: str, as_of="2025-06-15 00:00:00") -> DataFrame:
    return L.resuming_subscriptions(Tables(spark, base_dir).accounts, as_of)


def tier_price(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.tier_price(t.upload_files, t.accounts, t.price_tiers)


def postpaid_invoices(spark: SparkSession, base_dir: str, year: int = 2025, month: int = 6) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.postpaid_invoices(t.accounts, t.upload_files, t.price_tiers, year, month)


def lead_order_cost(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.lead_order_cost(t.lead_orders, t.accounts, t.price_tiers)


def reprice_failed_payments(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.reprice_failed_payments(t.payments, t.accounts, t.price_tiers)


def duplicate_uploads(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.duplicate_uploads(Tables(spark, base_dir).upload_files)


def dedupe_submissions(spark: SparkSession, base_dir: str, overwrite: bool = False) -> DataFrame:
    return L.dedupe_submissions(Tables(spark, base_dir).upload_files, overwrite)


def ledger_page(spark: SparkSession, base_dir: str, status: int = 7, page: int = 1, size: int = 10) -> DataFrame:
    return L.ledger_page(Tables(spark, base_dir).upload_files, status, page, size)


def file_acceptance_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return L.file_acceptance_gate(t.upload_files, t.accounts, t.industry_profiles)
