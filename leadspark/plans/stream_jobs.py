"""Streaming jobs run to completion over a folder's current tables.

Each run keeps its output and progress in a new folder under the session's
shared checkpoint root, so runs never mix.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from leadspark.session import scratch_path
from leadspark.streaming import jobs as S


def _run_dir(spark: SparkSession, name: str) -> str:
    return scratch_path(spark, f"{name}-{uuid.uuid4().hex[:12]}")


def usage_meter_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    root = _run_dir(spark, "usage-meter")
    out = os.path.join(root, "totals")
    q = S.start_usage_meter(spark, os.path.join(base_dir, "upload_files.parquet"), out,
                            os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return spark.read.parquet(out).select("email", "day", "files", "rows")


def incremental_upload_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    root = _run_dir(spark, "upload-ingest")
    out = os.path.join(root, "lines")
    q = S.start_upload_ingest(spark, os.path.join(base_dir, "upload_lines.parquet"), out,
                              os.path.join(root, "checkpoint"))
    q.awaitTermination()
    return S.read_cells(spark, out)
