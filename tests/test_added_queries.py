"""Address round trip, first-name gender fill and classifier metrics."""

from __future__ import annotations

import numpy as np

from leadspark.operators import addresses as A


def test_address_round_trip(spark):
    # Made-up addresses, including a comma-less one that must not parse.
    rows = [("f", 1, "12 Oak St", "Deer Hills", "CO", "07901"), ("f", 2, "PO Box 9, Unit 4", "Alder", "TX", "75001"),
            ("f", 3, "1 Main", None, "NV", "89001"), ("f", 4, None, None, None, None)]
    df = spark.createDataFrame(rows, "file_id string, line_no long, s string, c string, st string, z string")
    out = df.select("line_no", "s", "c", "st", "z", A.split_address(A.full_address("s", "c", "st", "z")).alias("p"),
                    A.is_full_address(A.full_address("s", "c", "st", "z")).alias("full")).collect()
    by = {r.line_no: r for r in out}
    for n in (1, 2):
        r = by[n]
        assert r.p.parsed and (r.p.street, r.p.city, r.p.state, r.p.zip) == (r.s, r.c, r.st, r.z)
    assert not by[3].p.parsed and by[3].full
    assert not by[4].p.parsed and not by[4].full


def test_gender_fill_from_first_names(spark):
    # Made-up cache answers: ANA mostly F, LEE tied (no fill).
    persons = spark.createDataFrame([("Ana Lee", "F"), ("ana Ray", "F"), ("Ana Bo", "M"), ("Lee Ray", "M"),
                                     ("Lee Bo", "F")], "full_name string, gender string")
    leads = spark.createDataFrame([("f", 1, "Ana", "Ana Kim", None), ("f", 2, None, "Lee Kim", "U"),
                                   ("f", 3, "Bo", "Bo Kim", "male")],
                                  "file_id string, line_no long, owner_first_name string, owner_full_name string, "
                                  "demo_gender string")
    got = {r.line_no: (r.gender, r.gender_source) for r in A.gender_fill(leads, persons).collect()}
    assert got == {1: ("F", "name"), 2: (None, None), 3: ("M", "file")}


def test_addresses_without_state_and_zip_have_no_trailing_comma(spark):
    parts = [("1 Elm St", "Kelton", None, None), ("1 Elm St", "", "NJ", "07901"), (None, None, None, None)]
    df = spark.createDataFrame(parts, "s string, c string, st string, z string")
    assert [r[0] for r in df.select(A.full_address("s", "c", "st", "z")).collect()] == ["1 Elm St, Kelton", "1 Elm St, NJ 07901", ""]
