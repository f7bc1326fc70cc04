"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from leadspark.session import build_session


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="leadspark-test-ckpt-")
    s = build_session("leadspark-tests", master="local[*]", shuffle_partitions=8,
                      extra={"spark.checkpoint.dir": ckpt, "spark.driver.memory": "6g"})
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def _norm(v):
    import datetime as dt
    from decimal import Decimal
    if isinstance(v, Decimal):
        v = float(v)
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return _norm(tuple(v))
    return v


def rows_of(df, columns=None) -> list:
    """Rows as sorted tuples of normalised values (floats to 6 places)."""
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def pandas_rows(pdf, columns) -> list:
    import pandas as pd
    out = []
    for rec in pdf[columns].itertuples(index=False):
        vals = []
        for v in rec:
            if v is None or v is pd.NaT or (not hasattr(v, "__len__") and pd.isna(v)):
                vals.append(None)
            elif hasattr(v, "to_pydatetime"):
                vals.append(_norm(v))
            elif hasattr(v, "item") and getattr(v, "ndim", 0) == 0:
                vals.append(_norm(v.item()))
            elif isinstance(v, (list, tuple)) or (hasattr(v, "tolist")):
                vals.append(_norm(list(v.tolist() if hasattr(v, "tolist") else v)))
            else:
                vals.append(_norm(v))
        out.append(tuple(vals))
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))
