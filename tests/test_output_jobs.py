"""Jobs that write tables: outputs are complete and consistent with the
corresponding queries."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from leadspark.plans import lead_jobs, ledger_jobs, output_jobs
from leadspark.sources.tables import Tables

from tests.conftest import rows_of


def test_parsed_and_enriched_outputs(spark, sf001):
    out = tempfile.mkdtemp(prefix="outputs-")
    p = output_jobs.write_parsed_uploads(spark, sf001, out)
    cells = spark.read.parquet(p["cells"]).select("file_id", "line_no", "column_name", "value")
    assert rows_of(cells) == rows_of(lead_jobs.parse_upload_lines(spark, sf001))
    assert spark.read.parquet(p["quarantine"]).count() == lead_jobs.quarantine_bad_lines(spark, sf001).count()
    e = output_jobs.write_enriched_leads(spark, sf001, out)
    enriched = spark.read.parquet(e["enriched"])
    assert enriched.count() == Tables(spark, sf001).leads.count()
    assert {"person_matched", "matched_as", "dist_km", "mail_state"} <= set(enriched.columns)
    assert spark.read.parquet(e["stale"]).count() > 0


def test_new_submissions_skip_repeats(spark, sf001):
    uploads = Tables(spark, sf001).upload_files
    repeats = ledger_jobs.dedupe_submissions(spark, sf001).filter("is_repeat").count()
    kept = output_jobs.new_submissions(uploads).select("file_id").distinct().count()
    assert kept == uploads.select("file_id").distinct().count() - repeats
    assert output_jobs.new_submissions(uploads, overwrite=True).count() == uploads.count()
