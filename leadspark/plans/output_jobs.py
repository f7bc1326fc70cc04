"""Jobs that write their results: parsed uploads, enriched leads, scored
deliveries with the ledger update, and submission de-duplication.

Outputs go under a caller-given folder; each call writes complete tables
with overwrite, so a rerun after a failure replaces partial output.
Partitioned writes are not repartitioned by the partition column first:
every task writes its own part of each partition folder, so a bulk file
never funnels through one writer.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadspark.functions.scores import equity_score
from leadspark.operators import enrich as E
from leadspark.operators import ledger as L
from leadspark.operators import quality as Q
from leadspark.sources import upload_lines as U
from leadspark.sources.tables import Tables

KEY = ["file_id", "line_no"]
DELIVERED = 7


def write_parsed_uploads(spark: SparkSession, base_dir: str, out_dir: str) -> dict:
    """Parse every upload with its header as schema; write the cells and
    the quarantined lines (file_id, line_no, reason) as tables."""
    lines = Tables(spark, base_dir).upload_lines
    paths = {"cells": os.path.join(out_dir, "cells"), "quarantine": os.path.join(out_dir, "quarantine")}
    U.parse_cells(lines).write.mode("overwrite").partitionBy("file_id").parquet(paths["cells"])
    U.quarantine(lines).write.mode("overwrite").parquet(paths["quarantine"])
    return paths


def write_enriched_leads(spark: SparkSession, base_dir: str, out_dir: str, as_of="2026-01-01") -> dict:
    """Enrich every lead row (ZIP and state values normalised, ZIP, person
    and property look-ups left-joined so unmatched rows stay), write the
    enriched table partitioned by file, and write the work list of stale
    or missing property look-ups."""
    from leadspark.functions import text as X
    t = Tables(spark, base_dir)
    enriched = E.enrich_rows(t.leads, t.zip_ref, t.person_cache, t.property_cache, as_of) \
        .withColumn("mail_state", X.state_code("mail_state_name_short_code")) \
        .withColumn("property_state", X.state_code("property_state_name_short_code"))
    paths = {"enriched": os.path.join(out_dir, "enriched"), "stale": os.path.join(out_dir, "stale_lookups")}
    E.write_enriched(enriched, paths["enriched"])
    E.stale_cache_worklist(t.leads, t.property_cache).write.mode("overwrite").parquet(paths["stale"])
    return paths


def deliver_scored_files(spark: SparkSession, base_dir: str, out_dir: str,
                         delivered_at: dt.datetime | None = None) -> dict:
    """Write each ready file's scored rows (score descending) as CSV with a
    header, one folder per file, and write the ledger with those files
    marked delivered (status 7, completion time set)."""
    t = Tables(spark, base_dir)
    scored = t.leads.select(*KEY, "inquiry", equity_score("equity_percent").alias("score"))
    rows = Q.delivery_order(scored, t.upload_files)
    paths = {"files": os.path.join(out_dir, "scored_files"), "ledger": os.path.join(out_dir, "upload_files")}
    # Ranges of (file, position) are written in order: a large file's parts,
    # taken by name, hold its rows by position.
    rows.select("file_id", "pos", "line_no", "score").repartitionByRange("file_id", "pos").sortWithinPartitions("file_id", "pos") \
        .write.mode("overwrite").option("header", True).partitionBy("file_id").csv(paths["files"])
    done = rows.select("file_id").distinct().withColumn("_done", F.lit(True))
    when = F.lit(delivered_at).cast("timestamp") if delivered_at else F.current_timestamp()
    ledger = t.upload_files.join(done, "file_id", "left")
    ledger = ledger.withColumn("status", F.when(F.col("_done"), F.lit(DELIVERED)).otherwise(F.col("status"))) \
        .withColumn("completion_date", F.when(F.col("_done") & F.col("completion_date").isNull(), when)
                    .otherwise(F.col("completion_date"))).drop("_done")
    ledger.select(*t.upload_files.columns).write.mode("overwrite").parquet(paths["ledger"])
    return paths


def new_submissions(uploads: DataFrame, overwrite: bool = False) -> DataFrame:
    """Ledger documents to process: repeats of a payload the account
    already sent are skipped unless ``overwrite`` is set."""
    rep = L.dedupe_submissions(uploads, overwrite).filter("is_repeat").select("file_id")
    return uploads.join(rep, "file_id", "left_anti")
