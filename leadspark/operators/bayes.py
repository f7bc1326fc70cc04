"""Bayesian look-alike scores from labelled leads.

The response rate of labelled rows that share a test row's feature values
is the posterior. Counting every feature prefix is a ROLLUP and every
feature subset a CUBE over the training rows; test rows are reduced to
their distinct feature tuples before matching, so the matching work is
bounded by the number of category combinations, not by the number of rows.
A null value never matches (it is a missing answer, not a category).
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["file_id", "line_no"]

# Demographic features in priority order (the last one is dropped first).
PRIORITY = ["lengthofresidence", "demo_gender", "maritalstatus", "householdincome", "education", "householdsize"]


def _grouped_counts(train: DataFrame, features: list[str], cube: bool) -> DataFrame:
    """Counts per grouping set; rows whose grouped keys hold a data null are
    dropped (nulls never match). ``_gid`` bit i set = feature i rolled up."""
    # Rows are counted per full tuple first, so only the tuples are expanded.
    tuples = train.groupBy(*features).agg(F.count(F.lit(1)).alias("_n"), F.sum("label").alias("_l"))
    g = (tuples.cube(*features) if cube else tuples.rollup(*features)).agg(
        F.sum("_n").alias("_m"), F.sum("_l").alias("_p"), F.grouping_id().alias("_gid"))
    k = len(features)
    for i, f in enumerate(features):
        rolled = F.shiftright(F.col("_gid"), k - 1 - i).bitwiseAND(1) == 1
        g = g.filter(rolled | F.col(f).isNotNull())
    return g


def _posterior(p: Column, m: Column) -> Column:
    return F.round(F.lit(100.0) * p / m, 2)


def posterior_backoff(test: DataFrame, train: DataFrame, features: list[str] = PRIORITY) -> DataFrame:
    """Posterior from the longest matching feature prefix; also the number
    of features used (0 = all training rows)."""
    counts = _grouped_counts(train, features, cube=False)
    tuples = test.select(*features).distinct()
    k = len(features)
    for used in range(k, -1, -1):
        gid = (1 << (k - used)) - 1
        level = counts.filter(F.col("_gid") == gid).select(
            *[F.col(f).alias(f"_t{i}") for i, f in enumerate(features[:used])],
            F.col("_m").alias(f"_m{used}"), F.col("_p").alias(f"_p{used}"))
        cond = [tuples[f] == level[f"_t{i}"] for i, f in enumerate(features[:used])]
        if used == 0:
            tuples = tuples.withColumn("_m0", level.agg(F.first("_m0")).scalar()) \
                .withColumn("_p0", level.agg(F.first("_p0")).scalar())
        else:
            tuples = tuples.join(level, cond, "left").drop(*[f"_t{i}" for i in range(used)])
    post = None
    used_n = None
    for used in range(k, -1, -1):
        hit = F.col(f"_m{used}").isNotNull() & (F.col(f"_m{used}") > 0)
        val = _posterior(F.col(f"_p{used}"), F.col(f"_m{used}"))
        post = F.when(hit, val) if post is None else post.when(hit, val)
        used_n = F.when(hit, F.lit(used)) if used_n is None else used_n.when(hit, F.lit(used))
    scored = tuples.select(*features, post.alias("posterior"), used_n.cast("int").alias("features_used"))
    cond = [test[f].eqNullSafe(scored[f]) for f in features]
    j = test.join(scored, cond, "left")
    return j.select(*[test[c] for c in KEY], "posterior", "features_used")


def posterior_best_subset(test: DataFrame, train: DataFrame, features: list[str] = PRIORITY) -> DataFrame:
    """Highest posterior over all non-empty feature subsets that match;
    ties to the smaller subset, then the earlier one in priority order."""
    k = len(features)
    counts = _grouped_counts(train, features, cube=True)
    tuples = test.select(*features).distinct()
    # Subsets as bit masks (bit k-1-i = feature i), listed by size then
    # lexicographically by positions; the list index is the tie-break rank.
    subsets = [s for size in range(1, k + 1) for s in combinations(range(k), size)]
    full = (1 << k) - 1
    smask = [sum(1 << (k - 1 - i) for i in s) for s in subsets]
    masks = F.array(*[F.struct(F.lit(full - m).alias("gid"), F.lit(m).alias("m"), F.lit(r + 1).alias("rank"))
                      for r, m in enumerate(smask)])
    present = sum((F.col(f).isNotNull().cast("int") * (1 << (k - 1 - i)) for i, f in enumerate(features)), F.lit(0))
    x = tuples.withColumn("_nn", present).select(*features, "_nn", F.explode(masks).alias("_s"))
    # A null never matches: keep subsets whose features are all present.
    x = x.filter(F.col("_s.m").bitwiseAND(F.lit(full) - F.col("_nn")) == 0)

    # One string key per (subset, values): rolled-up / unused features are
    # null on both sides and share a marker, so a plain equi-join matches.
    def key(gid, vals):
        return F.concat_ws("\u0001", gid.cast("string"), *[F.coalesce(v, F.lit("\u0000")) for v in vals])

    inset = {i: F.shiftright(F.col("_s.m"), k - 1 - i).bitwiseAND(1) == 1 for i in range(k)}
    tuple_key = key(F.lit(-1), [F.col(f).cast("string") for f in features])
    probe = x.select(tuple_key.alias("_tkey"), F.col("_s.rank").alias("_rank"),
                     key(F.col("_s.gid"), [F.when(inset[i], F.col(f).cast("string"))
                                           for i, f in enumerate(features)]).alias("_key"))
    c = counts.select("_m", "_p", key(F.col("_gid"), [F.col(f).cast("string") for f in features]).alias("_key"))
    hits = probe.join(c, "_key").select("_tkey", "_rank", _posterior(F.col("_p"), F.col("_m")).alias("posterior"))
    best = hits.groupBy("_tkey").agg(F.min(F.struct((-F.col("posterior")).alias("np"), F.col("_rank").alias("r")))
                                     .alias("_b"))
    names = F.array(*[F.array(*[F.lit(features[i]) for i in s]) for s in subsets])
    best = best.select("_tkey", (-F.col("_b.np")).alias("posterior"),
                       F.element_at(names, F.col("_b.r")).alias("features"))
    overall = train.agg(_posterior(F.sum("label"), F.count(F.lit(1)))).scalar()
    j = test.select(*KEY, tuple_key.alias("_tkey")).join(best, "_tkey", "left")
    return j.select(*KEY, F.coalesce(F.col("posterior"), overall).alias("posterior"),
                    F.coalesce(F.col("features"), F.array().cast("array<string>")).alias("features"))


def split_train_test(leads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled rows (``label`` 1 for responders) and unlabelled rows."""
    train = leads.filter(F.col("inquiry").isNotNull()).withColumn("label", (F.col("inquiry") == 1).cast("int"))
    test = leads.filter(F.col("inquiry").isNull())
    return train, test
