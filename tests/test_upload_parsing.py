"""Raw upload lines: CSV splitting, header normalisation, rejection reasons."""

from __future__ import annotations

import csv

from pyspark.sql import functions as F

from leadspark.sources import upload_lines as U

# Made-up CSV lines with quoting edge cases.
LINES = ['a,b,c', '"x,y",z', ',', '', '"say ""hi""",2', 'a,,b,', '"$120,000",NULL,nan', ' padded , x ']


def test_csv_fields_match_python_csv(spark):
    df = spark.createDataFrame([(l,) for l in LINES], "line string")
    got = [r[0] for r in df.select(U.csv_fields("line")).collect()]
    want = [next(csv.reader([l])) if l else [""] for l in LINES]
    assert got == want


def lines_frame(spark):
    # A made-up upload: header with a repeated name, then odd data lines.
    rows = [("f1", 0, 'Owner Name,"Mailing Zip",owner name'),
            ("f1", 1, "Ann Lee,07901,x"),
            ("f1", 2, ",,"),
            ("f1", 3, 'Owner Name,"Mailing Zip",owner name'),
            ("f1", 4, "Ann Lee,07901,x"),
            ("f1", 5, "too,many,fields,here"),
            ("f1", 6, "Bo Ray,  ,y"),
            ("f2", 1, "no,header")]
    return spark.createDataFrame(rows, "file_id string, line_no long, line string")


def test_header_positions(spark):
    h = U.header_positions(lines_frame(spark)).orderBy("position").collect()
    assert [(r.column_name, r.kept) for r in h] == [("owner_name", True), ("mailing_zip", True),
                                                    ("owner_name", False)]


def test_quarantine_reasons(spark):
    q = {(r.file_id, r.line_no): r.reason for r in U.quarantine(lines_frame(spark)).collect()}
    assert q == {("f1", 2): "empty", ("f1", 3): "header_repeat", ("f1", 4): "duplicate",
                 ("f1", 5): "field_count", ("f2", 1): "no_header"}


def test_parse_cells(spark):
    cells = sorted((r.line_no, r.column_name, r.value) for r in U.parse_cells(lines_frame(spark)).collect())
    assert cells == [(1, "mailing_zip", "07901"), (1, "owner_name", "Ann Lee"),
                     (6, "mailing_zip", None), (6, "owner_name", "Bo Ray")]


def test_file_preview_keeps_header_and_four_lines(spark):
    p = U.file_preview(lines_frame(spark)).filter(F.col("file_id") == "f1").orderBy("line_no").collect()
    assert [r.line_no for r in p] == [0, 1, 2, 3, 4]
