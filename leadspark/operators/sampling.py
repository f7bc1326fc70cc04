"""Training-set preparation: labels and fills, splits, class balance,
weighted samples, and quartile-band scores.

Random choices are deterministic: each row's random number is a hash of
its key and the seed, so a rerun (or a retried task) picks the same rows
whatever the partitioning. Exact counts come from skew-safe positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.functions import text as X
from leadspark.operators.ordering import number_rows
from leadspark.operators.stats import exact_quantiles

KEY = ["file_id", "line_no"]


def row_uniform(seed: int, *cols) -> Column:
    """Deterministic uniform number in (0, 1) from the row key and seed."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return (F.pmod(h, F.lit(2 ** 52)).cast("double") + 0.5) / float(2 ** 52)


def column_mode(df: DataFrame, column: str) -> Column:
    """Most frequent non-null value of a column over the whole frame (ties
    to the smallest), as a scalar subquery."""
    c = df.filter(F.col(column).isNotNull()).groupBy(column).count()
    return c.agg(F.min(F.struct((-F.col("count")).alias("n"), F.col(column).alias("v")))["v"]).scalar()


# Fill for missing numeric inputs of the response models.
NUMERIC_FILL = 9999.0


def prepare_training_labels(leads: DataFrame) -> DataFrame:
    """Binary label and fills: numeric gaps to 9999, categorical gaps to the
    table-wide mode (or 'Unknown')."""
    out = [*KEY, F.coalesce((F.col("inquiry") == 1).cast("int"), F.lit(0)).alias("label")]
    for c in ["market_price", "equity_percent", "living_area_sqft"]:
        out.append(F.coalesce(F.col(c).cast("double"), F.lit(NUMERIC_FILL)).alias(c))
    for c in ["ownrent", "maritalstatus"]:
        out.append(F.coalesce(F.col(c), column_mode(leads, c), F.lit("Unknown")).alias(c))
    return leads.select(*out)


def stratified_split(rows: DataFrame, label: str = "label", train_share: float = 0.8, seed: int = 7) -> DataFrame:
    """Exactly floor(share * n) rows of each label to 'train', the rest to
    'test', in the order of a seeded hash."""
    r = rows.withColumn("_u", row_uniform(seed, *KEY))
    num = number_rows(r, [label], ["_u", "file_id", "line_no"], name="_pos")
    n = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    j = num.join(F.broadcast(n), label)
    split = F.when(F.col("_pos") <= F.floor(F.col("_n") * train_share), "train").otherwise("test")
    return j.select(*KEY, F.col(label).cast("int").alias("label"), split.alias("split"))


def class_balance(rows: DataFrame, label: str = "label", seed: int = 7) -> DataFrame:
    """All positives plus as many negatives as positives (or all negatives
    when fewer), chosen by a seeded hash order."""
    pos = rows.filter(F.col(label) == 1)
    neg = rows.filter(F.col(label) != 1)
    n_pos = pos.agg(F.count(F.lit(1))).scalar()
    neg = number_rows(neg.withColumn("_u", row_uniform(seed, *KEY)), [], ["_u", "file_id", "line_no"], name="_pos")
    keep = neg.filter(F.col("_pos") <= n_pos).select(*KEY, F.lit(0).alias("label"))
    return pos.select(*KEY, F.lit(1).alias("label")).unionByName(keep)


def weighted_sample(leads: DataFrame, n: int = 1000, seed: int = 7) -> DataFrame:
    """Sample of up to ``n`` rows without replacement, each draw weighted by
    the share of eligible rows with the row's ZIP.

    Efraimidis-Spirakis: the rows with the smallest -ln(u)/w are a weighted
    sample without replacement; ``orderBy.limit`` keeps a top-n per task
    before merging, so only n rows per task move.
    """
    e = leads.select(*KEY, X.zip5("property_zip_code").alias("zip")).filter(F.col("zip").isNotNull())
    w = e.groupBy("zip").agg(F.count(F.lit(1)).alias("_c"))
    j = e.join(w, "zip")
    key = -F.log(row_uniform(seed, "file_id", "line_no", "zip")) / F.col("_c")
    return j.withColumn("_k", key).orderBy("_k", "file_id", "line_no").limit(n).select(*KEY, "zip")


QUARTILE_FEATURES = ["market_price", "equity_percent", "living_area_sqft"]


def quartile_score(test: DataFrame, train: DataFrame, features: list[str] = QUARTILE_FEATURES,
                   keep_columns: bool = False, name: str = "score", test_stats: DataFrame | None = None) -> DataFrame:
    """Band score of each test row against train quartiles and range:
    +30 in [test Q1, train Q3], +20 in (train min, Q1), +20 in (Q3, max],
    +10 above max, summed over features. Quantiles are exact and computed
    without collecting values (see ``exact_quantiles``); ``test_stats``
    (default ``test``) is the frame the test quartile is taken from."""
    total = F.lit(0)
    for f in features:
        q1 = exact_quantiles(test if test_stats is None else test_stats, f, [0.25], prefix="q") \
            .select(F.col("q0")).scalar()
        q3 = exact_quantiles(train, f, [0.75], prefix="q").select(F.col("q0")).scalar()
        lo = train.agg(F.min(F.col(f).cast("double"))).scalar()
        hi = train.agg(F.max(F.col(f).cast("double"))).scalar()
        v = F.col(f).cast("double")
        pts = (F.when((v >= q1) & (v <= q3), 30).otherwise(0)
               + F.when((v > lo) & (v < q1), 20).otherwise(0)
               + F.when((v > q3) & (v <= hi), 20).otherwise(0)
               + F.when(v > hi, 10).otherwise(0))
        total = total + F.coalesce(pts, F.lit(0))
    cols = test.columns if keep_columns else KEY
    return test.select(*cols, total.cast("int").alias(name))
