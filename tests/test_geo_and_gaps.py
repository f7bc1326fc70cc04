"""ZIP gap filling, nearest ZIP and conversion likelihood against direct
computations; the gap fill runs with tiny blocks so neighbours are found
across block boundaries."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F
from leadspark.operators import enrich as E

LEAD_SCHEMA = ("file_id string, line_no long, property_zip_code string, property_latitude double, "
               "property_longitude double")


def test_gap_fill_across_blocks(spark):
    rng = np.random.default_rng(7)
    rows = []
    for f in ["a", "b"]:
        for i in range(1, 80):
            z = f"{int(rng.integers(10000, 99999))}" if rng.random() < 0.25 else None
            rows.append((f, i * 3, z, None, None))
    rows.append(rows[5])  # a verbatim repeated row
    df = spark.createDataFrame(rows, LEAD_SCHEMA)
    got = {(r.file_id, r.line_no): (r.zip, r.filled) for r in E.gap_fill_property_zip(df, block=4).collect()}
    for f in ["a", "b"]:
        lines = sorted({(r[1], r[2]) for r in rows if r[0] == f})
        have = [(n, z) for n, z in lines if z is not None]
        for n, z in lines:
            if z is not None:
                assert got[(f, n)] == (z, False)
                continue
            prev = [h for h in have if h[0] < n]
            nxt = [h for h in have if h[0] > n]
            p, q = (prev[-1] if prev else None), (nxt[0] if nxt else None)
            want = None if p is None and q is None else (
                p[1] if q is None or (p is not None and n - p[0] <= q[0] - n) else q[1])
            assert got[(f, n)] == (want, want is not None)


def zips(spark, n=300, seed=3):
    rng = np.random.default_rng(seed)
    rows = [(f"{10000 + i:05d}", float(rng.uniform(25, 65)), float(rng.uniform(-160, -70)),
             ["AA", "BB", "CC"][i % 3], 5000, False, float(rng.uniform(1, 100)), "Town", "County", 40.0,
             50000.0, 250000.0) for i in range(n)]
    return spark.createDataFrame(rows, "zip string, lat double, lng double, state_id string, population long, "
                                       "military boolean, density double, city string, county_name string, "
                                       "age_median double, income_household_median double, home_value double")
