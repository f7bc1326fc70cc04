"""Parsing of ledger text fields: row counts and money strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def row_count(c) -> Column:
    """Whole number from a stored row count ('1,234', ' 12 ', '', 'NaN').

    Commas and white space are removed; anything that is then not all digits
    counts as 0.
    """
    x = F.regexp_replace(_c(c), "[,\\s]", "")
    return F.when(x.rlike("^[0-9]+$"), F.coalesce(x.try_cast("bigint"), F.lit(0)))\
        .otherwise(F.lit(0)).cast("bigint")


def money(c) -> Column:
    """Amount from text such as '$1,200.50' or '96.26'; unparsable -> null.

    'NaN' and infinities are rejected so a sum never turns NaN.
    """
    x = F.regexp_replace(_c(c), "[$,\\s]", "")
    ok = x.rlike("^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$")
    return F.when(ok, x.try_cast("decimal(24,6)"))
