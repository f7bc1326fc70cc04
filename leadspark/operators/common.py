"""Small shared building blocks for operators."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count of a table that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 200_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only after checking that it has at most ``limit`` rows.

    Used for reference tables (tiers, industry profiles, per-plan arrays)
    whose size does not grow with the lead data. Bigger inputs are returned
    unchanged and the planner falls back to a shuffle join (AQE can still
    convert it at run time from measured sizes).
    """
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def dec(value: str) -> Column:
    """Exact decimal literal (avoids binary floating point in money math)."""
    d = Decimal(value)
    scale = max(0, -d.as_tuple().exponent)
    precision = max(len(d.as_tuple().digits), scale + 1)
    return F.lit(d).cast(f"decimal({precision},{scale})")


def norm_key(c) -> Column:
    """Trimmed, lower-cased text for case-insensitive matching."""
    x = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(x))
