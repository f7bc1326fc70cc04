"""Feature drift between a file to be scored and the labelled leads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.operators.ordering import number_rows

FEATURES = ["equity_percent", "market_price", "last_sale_price", "lot_acreage", "living_area_sqft", "year_built"]
# Kolmogorov-Smirnov factor of the 5 % level.
CRITICAL = 1.36


def feature_drift(leads: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Largest distance between the distributions of a file's unlabelled leads
    and of all labelled ones, per feature, and whether it is significant.

    Values are counted first and summed up in order over many tasks. The
    distance is largest at a value of the file or just below one.
    """
    new = leads.filter(F.col("inquiry").isNull())
    rows = new.groupBy("file_id").agg(F.count(F.lit(1)).alias("rows")) \
        .select("file_id", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"), "rows")
    values = leads.select("file_id", F.col("inquiry").isNotNull().cast("long").alias("labelled"),
                          *[F.col(f).cast("double").alias(f) for f in features]) \
        .unpivot(["file_id", "labelled"], features, "feature", "value") \
        .filter(F.col("value").isNotNull() & ~F.isnan("value"))
    trained = values.groupBy("feature", "value").agg(F.sum("labelled").alias("here"))
    m = trained.groupBy("feature").agg(F.sum("here").alias("m"))
    trained = number_rows(trained, ["feature"], ["value"], name="place", running={"upto": "here"}).drop("place")
    own = values.filter(F.col("labelled") == 0).groupBy("file_id", "feature", "value").agg(F.count(F.lit(1)).alias("own_here"))
    n = own.groupBy("file_id", "feature").agg(F.sum("own_here").alias("n"))
    own = number_rows(own, ["file_id", "feature"], ["value"], name="place", running={"own_upto": "own_here"}).drop("place")
    sizes = rows.join(n, ["file_id", "feature"], "left").join(F.broadcast(m), "feature", "left") \
        .withColumn("n", F.coalesce("n", F.lit(0)))
    share = lambda count, total: F.try_divide(F.col(count) if isinstance(count, str) else count, F.col(total))
    gap = F.greatest(
        F.abs(share("own_upto", "n") - share("upto", "m")),
        F.abs(share(F.col("own_upto") - F.col("own_here"), "n") - share(F.col("upto") - F.col("here"), "m")))
    found = own.join(trained, ["feature", "value"]).join(sizes.select("file_id", "feature", "n", "m"), ["file_id", "feature"]) \
        .groupBy("file_id", "feature").agg(F.max(F.when(F.col("m") > 0, gap)).alias("ks"))
    limit = CRITICAL * F.sqrt(F.try_divide(F.col("n") + F.col("m"), F.col("n").cast("double") * F.col("m")))
    return sizes.join(found, ["file_id", "feature"], "left") \
        .select("file_id", "feature", "rows", "n", "ks", (F.col("ks") > limit).alias("drifted"))
