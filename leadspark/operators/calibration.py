"""Score recalibration: bring the share of a file's leads above 100 into the
accepted band by one shift for the whole file.

One shift keeps the order of the leads. It is found on the counts per file and
score, so a file's rows are never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BAND_LOW, BAND_HIGH = 0.30, 0.75
CUT = 100


def recalibrate(scored: DataFrame, score_col: str = "score", low: float = BAND_LOW, high: float = BAND_HIGH) -> DataFrame:
    """Add ``recalibrated``, ``shift`` and ``in_band`` to every row.

    The shift moves one of the file's own scores to 100, so that only the higher
    ones lie above it; of all that lead into the band the smallest is taken. A
    file inside the band isn't shifted. Nor is one that no shift brings there
    because too many leads share a score: its ``in_band`` is false. Leads without
    a score count as not above 100 and keep none.
    """
    score = F.col(score_col).cast("double")
    counts = scored.groupBy("file_id", score.alias("cut")).agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("file_id")
    higher = whole.orderBy(F.desc_nulls_last("cut")).rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("n").over(whole)
    above = F.coalesce(F.sum("n").over(higher), F.lit(0)) / total
    now = F.sum(F.when(F.col("cut") > CUT, F.col("n")).otherwise(0)).over(whole) / total
    cuts = counts.select("file_id", (CUT - F.col("cut")).alias("shift"), above.alias("above"), now.alias("now"))
    fits = F.when(F.col("above").between(low, high), F.struct(F.abs("shift").alias("size"), "shift"))
    files = cuts.groupBy("file_id").agg(F.min(fits)["shift"].alias("found"), F.first("now").between(low, high).alias("fine"))
    files = files.select("file_id", F.when(F.col("fine"), 0.0).otherwise(F.coalesce("found", F.lit(0.0))).alias("shift"),
                         (F.col("fine") | F.col("found").isNotNull()).alias("in_band"))
    return scored.join(files, "file_id").select(
        *[scored[c] for c in scored.columns], (score + F.col("shift")).alias("recalibrated"), "shift", "in_band")
