"""Streaming ingest and usage meter: several appended files, a restart in
between, and the final tables equal the batch computation."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from leadspark.operators.ledger import delivered_uploads
from leadspark.sources import upload_lines as U
from leadspark.streaming import jobs as S

from tests.conftest import rows_of


LINE = "file_id string, line_no long, line string"


def test_ingest_restarts_without_duplicates_or_gaps(spark):
    root = tempfile.mkdtemp(prefix="ingest-")
    src, out, checkpoint = (os.path.join(root, k) for k in ("source", "lines", "checkpoint"))
    # Made-up upload lines; the header of f2 and the original of a repeated
    # f1 line arrive after the lines that depend on them, f3 never gets one.
    batches = [
        [("f1", 0, "name,zip"), ("f1", 3, "Ann,07901"), ("f2", 1, "Bo,1234"), ("f2", 7, "Bo,1234"), ("f3", 1, "x")],
        [("f1", 2, "Ann,07901"), ("f2", 0, "name,zip"), ("f1", 4, "bad,line,x"), ("f1", 9, "Ann,07901")],
        [("f1", 5, ","), ("f2", 2, "Cy,99"), ("f1", 1, "Ann,07901"), ("f1", 6, "name,zip"), ("f1", 8, None)],
        [("f1", 1, "Ann,07901"), ("f1", 9, "Ann,07901")],  # sent again
    ]
    for i, b in enumerate(batches):
        spark.createDataFrame(b, LINE).write.mode("overwrite").parquet(os.path.join(src, f"part{i}"))
        S.start_upload_ingest(spark, os.path.join(src, "*"), out, checkpoint).awaitTermination()
        everything = spark.createDataFrame([r for b in batches[:i + 1] for r in b], LINE).distinct()
        assert rows_of(S.read_cells(spark, out)) == rows_of(U.parse_cells(everything))
        assert rows_of(S.read_quarantine(spark, out)) == rows_of(U.quarantine(everything))


def test_growing_file_costs_only_its_new_lines(spark):
    root = tempfile.mkdtemp(prefix="grow-")
    src, out, checkpoint = (os.path.join(root, k) for k in ("source", "lines", "checkpoint"))
    sizes = []
    for i in range(3):
        # Made-up lines: 200 new ones of the same file each time.
        new = [("f", n, f"name {n},{n}" if n else "name,zip") for n in range(i * 200, i * 200 + 200)]
        spark.createDataFrame(new, LINE).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        q = S.start_upload_ingest(spark, os.path.join(src, "*"), out, checkpoint)
        q.awaitTermination()
        sizes.append(sum(p.numInputRows for p in q.recentProgress))
        assert S.read_cells(spark, out).count() == 2 * (i * 200 + 199)
    assert sizes == [200, 200, 200]


def test_ingest_of_an_empty_table(spark):
    root = tempfile.mkdtemp(prefix="empty-")
    src, out = os.path.join(root, "source"), os.path.join(root, "lines")
    spark.createDataFrame([], LINE).write.parquet(src)
    S.start_upload_ingest(spark, src, out, os.path.join(root, "checkpoint")).awaitTermination()
    assert S.read_cells(spark, out).count() == 0 and S.read_quarantine(spark, out).count() == 0


def test_cells_are_read_where_they_lie(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="in-place-")
    src, out, checkpoint = (os.path.join(root, k) for k in ("source", "lines", "checkpoint"))
    # Made-up upload lines, one upload without an id; the first copy of a text comes last.
    batches = [[("f", 0, "name,zip"), ("f", 3, "Ann,07901"), ("f", 4, "Bo,"), (None, 0, "name"), (None, 2, "Cy"), (None, 3, None)],
               [("f", 1, "Ann,07901"), ("f", 1, "Ann,07901")]]
    for i, b in enumerate(batches):
        spark.createDataFrame(b, LINE).write.parquet(os.path.join(src, f"part{i}"))
        S.start_upload_ingest(spark, os.path.join(src, "*"), out, checkpoint).awaitTermination()
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        few = S.read_cells(spark, out)
        assert "Exchange hashpartitioning" not in few._jdf.queryExecution().executedPlan().toString()
        monkeypatch.setattr(S, "bounded_broadcast", lambda df: df)  # as for too many replaced lines
        many = S.read_cells(spark, out)
        assert "Exchange hashpartitioning" in many._jdf.queryExecution().executedPlan().toString()
        assert rows_of(few) == rows_of(many) == rows_of(spark.createDataFrame(
            [("f", 1, "name", "Ann"), ("f", 1, "zip", "07901"), ("f", 4, "name", "Bo"), ("f", 4, "zip", None), (None, 2, "name", "Cy")],
            few.schema))
    finally:
        spark.conf.set(setting, before)


def test_usage_meter_counts_late_rows_once(spark):
    root = tempfile.mkdtemp(prefix="meter-")
    src = os.path.join(root, "source")
    t = dt.datetime
    schema = "file_id string, email string, record_count string, status int, completion_date timestamp"
    batches = [[("a", "x@e", "10", 7, t(2025, 1, 5, 3)), ("b", "x@e", "1,000", 7, t(2025, 1, 6))],
               [("a", "x@e", "10", 7, t(2025, 1, 5, 3)), ("c", "x@e", "5", 7, t(2025, 1, 1)),
                ("d", "y@e", "n/a", 7, t(2025, 1, 6)), ("e", "y@e", "7", 2, t(2025, 1, 6))]]
    out, ck = os.path.join(root, "totals"), os.path.join(root, "ck")
    for i, b in enumerate(batches):
        spark.createDataFrame(b, schema).write.mode("overwrite").parquet(os.path.join(src, f"p{i}"))
        S.start_usage_meter(spark, os.path.join(src, "*"), out, ck).awaitTermination()
    everything = spark.createDataFrame([r for b in batches for r in b], schema)
    want = S.usage_totals(everything)
    assert rows_of(spark.read.parquet(out)) == rows_of(want)
    assert sorted((r.email, str(r.day), r.files, r.rows) for r in want.collect()) == [
        ("x@e", "2025-01-01", 1, 5), ("x@e", "2025-01-05", 1, 10), ("x@e", "2025-01-06", 1, 1000),
        ("y@e", "2025-01-06", 1, 0)]
