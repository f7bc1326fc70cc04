"""Upload parsing on the real upload lines against a plain-Python reading
with the csv module: header normalisation, rejected lines, cells and
per-column valid-data flags."""

from __future__ import annotations

import csv
import os
from collections import defaultdict

import pytest

from leadspark.plans import lead_jobs


def norm(name: str) -> str:
    x = name.lower().strip().replace('"', " ")
    return x.replace(" ", "_").replace("/", "_")


def fields(line: str) -> list:
    return next(csv.reader([line])) if line else [""]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} absent")
    return path


def expected(spark, folder):
    rows = spark.read.parquet(os.path.join(folder, "upload_lines.parquet")).collect()
    files = defaultdict(dict)
    for r in rows:
        files[r.file_id][r.line_no] = r.line
    headers, rejected, cells, valid = {}, {}, set(), {}
    for fid, lines in files.items():
        hdr = fields(lines[0]) if 0 in lines else None
        if hdr is not None:
            names = [norm(h) for h in hdr]
            kept = [names.index(n) == i for i, n in enumerate(names)]
            headers[fid] = [(i, hdr[i], names[i], kept[i]) for i in range(len(hdr))]
            for i, n in enumerate(names):
                if kept[i]:
                    valid[(fid, n)] = 0
        first_seen = {}
        for no in sorted(lines):
            first_seen.setdefault(lines[no], no)
        for no in sorted(n for n in lines if n > 0):
            if hdr is None:
                rejected[(fid, no)] = "no_header"
                continue
            f = fields(lines[no])
            if len(f) != len(hdr):
                reason = "field_count"
            elif all(x.strip() == "" for x in f):
                reason = "empty"
            elif f == hdr:
                reason = "header_repeat"
            elif first_seen[lines[no]] < no:
                reason = "duplicate"
            else:
                reason = None
            if reason:
                rejected[(fid, no)] = reason
                continue
            for i, v in enumerate(f):
                if kept[i]:
                    val = v.strip() or None
                    cells.add((fid, no, names[i], val))
                    if val is not None and val.lower() != "nan":
                        valid[(fid, names[i])] += 1
    return headers, rejected, cells, valid


def test_parsing_matches_csv_module(spark, folder):
    headers, rejected, cells, valid = expected(spark, folder)
    got_h = defaultdict(list)
    for r in lead_jobs.normalise_headers(spark, folder).collect():
        got_h[r.file_id].append((r.position, r.raw_name, r.column_name, r.kept))
    assert {k: sorted(v) for k, v in got_h.items()} == headers
    got_q = {(r.file_id, r.line_no): r.reason for r in lead_jobs.quarantine_bad_lines(spark, folder).collect()}
    assert got_q == rejected
    got_c = {(r.file_id, r.line_no, r.column_name, r.value) for r in lead_jobs.parse_upload_lines(spark, folder).collect()}
    assert got_c == cells
    got_v = {(r.file_id, r.column_name): (r.has_valid, r.valid_count)
             for r in lead_jobs.column_valid_data(spark, folder).collect()}
    assert got_v == {k: (n > 0, n) for k, n in valid.items()}
