"""Feature statistics over labelled leads: association tests, correlations,
value profiles and purchase criteria.

Every statistic starts from a grouped count (feature, value, label), so the
heavy work is a partially aggregated shuffle whose output size depends on
the number of categories, not on the number of leads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadspark.functions.distributions import chi2_sf
from leadspark.operators.ordering import number_rows

KEY = ["file_id", "line_no"]

# Demographic features tested against the response label.
DEMOGRAPHIC_FEATURES = ["ownrent", "maritalstatus", "householdincome", "education",
                        "demo_gender", "lengthofresidence", "presenceofchildren"]


def labelled(leads: DataFrame) -> DataFrame:
    """Rows with a known outcome and ``label`` = 1 for responders."""
    return leads.filter(F.col("inquiry").isNotNull()) \
        .withColumn("label", (F.col("inquiry") == 1).cast("int"))


def feature_label_counts(rows: DataFrame, features: list[str]) -> DataFrame:
    """(feature, value, label, n) for non-null values: one unpivot and one
    grouped count."""
    long = rows.select("label", *[F.col(f).cast("string").alias(f) for f in features]) \
        .unpivot(["label"], features, "feature", "value").filter(F.col("value").isNotNull())
    return long.groupBy("feature", "value", "label").agg(F.count(F.lit(1)).alias("n"))


def contingency(counts: DataFrame) -> DataFrame:
    """Full (feature, value, label) grid with observed and expected counts.

    Labels are the ones present for the feature; cells with no rows get 0.
    All windows here run over the small count table.
    """
    values = counts.groupBy("feature", "value").agg(F.sum("n").alias("row_n"))
    labels = counts.groupBy("feature", "label").agg(F.sum("n").alias("col_n"))
    grid = values.join(labels, "feature")
    g = grid.join(counts, ["feature", "value", "label"], "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0)))
    wf = Window.partitionBy("feature")
    return (g.withColumn("total", F.sum("n").over(wf))
            .withColumn("r", F.size(F.collect_set("value").over(wf)))
            .withColumn("k", F.size(F.collect_set("label").over(wf)))
            .withColumn("expected", F.col("row_n") * F.col("col_n") / F.col("total")))


def chi_square(rows: DataFrame, features: list[str]) -> DataFrame:
    """Pearson chi-square per feature against ``label`` (Yates correction
    when dof = 1), degrees of freedom and upper-tail p-value."""
    c = contingency(feature_label_counts(rows, features))
    dof = (F.col("r") - 1) * (F.col("k") - 1)
    diff = F.abs(F.col("n") - F.col("expected"))
    adj = F.when(dof == 1, F.greatest(F.lit(0.0), diff - 0.5)).otherwise(diff)
    g = c.groupBy("feature").agg(F.sum(adj * adj / F.col("expected")).alias("chi2"),
                                 F.first(dof).cast("int").alias("dof"),
                                 F.first("total").alias("n_rows"), F.first("r").alias("r"),
                                 F.first("k").alias("k"))
    return g.withColumn("p_value", chi2_sf(F.col("chi2"), F.col("dof")))


RANKED_FEATURES = DEMOGRAPHIC_FEATURES + ["absentee_owner", "owner_occupied", "property_type"]


def feature_ranking(rows: DataFrame, features: list[str] = RANKED_FEATURES) -> DataFrame:
    """Features ranked by chi-square p-value and by importance in a naive
    Bayes model of the label.

    The model's log odds are a sum of one term per feature, learnt from the
    counts of its values (null is a value; one half is added to each count).
    A feature's importance is the mean distance of its term from the average,
    as a share of all features' distances. One grouped count feeds the model.
    """
    names = rows.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    tests = chi_square(rows, features).select("feature", F.when((F.col("r") > 1) & (F.col("k") > 1), F.col("p_value")).alias("p"))
    long = rows.select("label", *[F.col(f).cast("string").alias(f) for f in features]).unpivot(["label"], features, "feature", "value")
    values = long.groupBy("feature", "value").agg(F.sum("label").alias("yes"), F.sum(1 - F.col("label")).alias("no"))
    per = Window.partitionBy("feature")
    term = F.log((F.col("yes") + 0.5) / (F.col("no") + 0.5))
    n = F.col("yes") + F.col("no")
    values = values.select("feature", term.alias("term"), n.alias("n"), (F.sum(term * n).over(per) / F.sum(n).over(per)).alias("mean"),
                           ((F.count(F.lit(1)).over(per) > 1) & (F.sum("yes").over(per) > 0) & (F.sum("no").over(per) > 0)).alias("learns"))
    weight = F.when(F.first("learns"), F.sum(F.abs(F.col("term") - F.col("mean")) * F.col("n")) / F.sum("n")).otherwise(0.0)
    weights = values.groupBy("feature").agg(weight.alias("weight"))
    table = names.join(tests, "feature", "left").join(weights, "feature", "left") \
        .withColumns({"p_value": F.coalesce("p", F.lit(1.0)), "weight": F.coalesce("weight", F.lit(0.0))})
    every = Window.partitionBy()
    table = table.withColumn("importance", F.coalesce(F.try_divide("weight", F.sum("weight").over(every)), F.lit(0.0)))
    return table.select("feature", "p_value", F.rank().over(every.orderBy("p_value")).alias("p_rank"), "importance",
                        F.rank().over(every.orderBy(F.desc("importance"))).alias("importance_rank"))


def cramers_v(rows: DataFrame, features: list[str]) -> DataFrame:
    """Bias-corrected Cramér's V from the chi-square table."""
    t = chi_square(rows, features)
    n, r, k = F.col("n_rows"), F.col("r"), F.col("k")
    phi2c = F.greatest(F.lit(0.0), F.col("chi2") / n - (k - 1) * (r - 1) / (n - 1))
    rc = r - (r - 1) * (r - 1) / (n - 1)
    kc = k - (k - 1) * (k - 1) / (n - 1)
    den = F.least(kc - 1, rc - 1)
    return t.select("feature", F.when(den > 0, F.sqrt(phi2c / den)).alias("v"))


def phi_coefficient(rows: DataFrame, feature: str = "presenceofchildren", yes: str = "Y", no: str = "N") -> DataFrame:
    """Phi between a yes/no feature and the label (one row)."""
    r = rows.filter(F.col(feature).isin(yes, no))
    x = F.col(feature) == yes
    y = F.col("label") == 1
    g = r.agg(F.count(F.lit(1)).alias("n"),
              F.count(F.when(x & y, 1)).cast("double").alias("a"), F.count(F.when(x & ~y, 1)).cast("double").alias("b"),
              F.count(F.when(~x & y, 1)).cast("double").alias("c"), F.count(F.when(~x & ~y, 1)).cast("double").alias("d"))
    a, b, c, d = (F.col(v) for v in "abcd")
    den = F.sqrt((a + b) * (c + d) * (a + c) * (b + d))
    return g.select("n", F.when(den != 0, (a * d - b * c) / den).alias("phi"))


def mutual_information(rows: DataFrame, features: list[str]) -> DataFrame:
    """Mutual information (nats) of each feature with the label."""
    c = contingency(feature_label_counts(rows, features)).filter(F.col("n") > 0)
    pxy = F.col("n") / F.col("total")
    term = pxy * F.log(F.col("n") * F.col("total") / (F.col("row_n") * F.col("col_n")))
    return c.groupBy("feature").agg(F.first("total").cast("bigint").alias("n"), F.sum(term).alias("mi"))


def correlation_ratio(rows: DataFrame, features: list[str]) -> DataFrame:
    """Correlation ratio eta = sqrt(SSB / SST) of the label over categories."""
    counts = feature_label_counts(rows, features)
    per = counts.groupBy("feature", "value").agg(F.sum("n").alias("nc"),
                                                 F.sum(F.col("n") * F.col("label")).alias("sc"))
    wf = Window.partitionBy("feature")
    per = per.withColumn("N", F.sum("nc").over(wf)).withColumn("S", F.sum("sc").over(wf))
    m = F.col("S") / F.col("N")
    g = per.groupBy("feature").agg(
        F.sum(F.col("nc") * F.pow(F.col("sc") / F.col("nc") - m, 2)).alias("ssb"),
        F.first(F.col("N") * m * (1 - m)).alias("sst"))
    return g.select("feature", F.when(F.col("sst") > 0, F.sqrt(F.col("ssb") / F.col("sst"))).otherwise(0.0)
                    .alias("eta"))


# Numeric variables correlated pairwise (with the label) for selection.
NUMERIC_FEATURES = ["label", "lot_acreage", "living_area_sqft", "num_bedrooms", "num_bathrooms", "year_built",
                    "market_price", "last_sale_price", "estimated_equity", "equity_percent", "householdsize"]


def feature_correlations(rows: DataFrame, variables: list[str] = NUMERIC_FEATURES, target: str = "label",
                         min_abs: float = 0.1) -> DataFrame:
    """Pearson r for every pair of variables over pairwise-complete rows,
    in one aggregation pass; ``selected`` marks pairs with the target whose
    |r| exceeds ``min_abs``."""
    names = sorted(variables)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    x = rows.select(*[F.col(v).cast("double").alias(v) for v in names])
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count(F.when(both, 1)).alias(f"n{i}"), F.corr(a, b).alias(f"r{i}")]
    g = x.agg(*aggs)
    structs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"n{i}").alias("n"), F.col(f"r{i}").alias("r"))
               for i, (a, b) in enumerate(pairs)]
    long = g.select(F.explode(F.array(*structs)).alias("s")).select("s.*")
    r = F.when((F.col("n") >= 2) & ~F.isnan("r"), F.col("r"))
    sel = ((F.col("a") == target) | (F.col("b") == target)) & F.coalesce(F.abs(r) > min_abs, F.lit(False))
    return long.select("a", "b", r.alias("r"), sel.alias("selected"))


def value_profile(leads: DataFrame, columns: list[str] = DEMOGRAPHIC_FEATURES) -> DataFrame:
    """Count and percent of every value (null included) per file and column."""
    long = leads.select("file_id", *[F.col(c).cast("string").alias(c) for c in columns]) \
        .unpivot(["file_id"], columns, "column_name", "value")
    g = long.groupBy("file_id", "column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy("file_id", "column_name")
    return g.withColumn("pct", (F.lit(100.0) * F.col("cnt") / F.sum("cnt").over(w)).cast("double"))


def top_values(df: DataFrame, by: str, column: str, k: int) -> DataFrame:
    """(by, array of the k most frequent non-null values), ties by value."""
    c = df.filter(F.col(column).isNotNull()).groupBy(by, column).count()
    w = Window.partitionBy(by).orderBy(F.col("count").desc(), F.col(column).asc())
    top = c.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
    return top.groupBy(by).agg(F.transform(F.array_sort(F.collect_list(F.struct("_r", column))),
                                           lambda s: s[column]).alias(column))


def exact_quantiles(df: DataFrame, value: str, probs: list[float], by: list[str] | None = None,
                    prefix: str = "q") -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics,
    one row per group with ``{prefix}{i}``.

    Rows are counted per value first, so a very common value is no hot key.
    A running sum over the values (``number_rows``) tells which positions each
    one takes, and only the values at the quantiles' positions are kept.
    """
    by = by or []
    x = df.filter(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    num = number_rows(x, by, ["_v"], name="_k", running={"_upto": "_c"})
    if by:
        num = num.join(x.groupBy(*by).agg(F.sum("_c").alias("_n")), by)
    else:
        num = num.withColumn("_n", x.agg(F.sum("_c")).scalar())

    def holds(position: Column) -> Column:
        return (position <= F.col("_upto")) & (position > F.col("_upto") - F.col("_c"))

    outs, near = [], F.lit(False)
    for i, p in enumerate(probs):
        h = (F.col("_n") - 1) * F.lit(p)
        lo = F.floor(h) + 1
        outs += [F.max(F.when(holds(lo), F.col("_v"))).alias(f"_lo{i}"), F.max(F.when(holds(lo + 1), F.col("_v"))).alias(f"_hi{i}"),
                 F.first(h - F.floor(h)).alias(f"_f{i}")]
        near = near | holds(lo) | holds(lo + 1)
    g = num.filter(near).groupBy(*by).agg(*outs) if by else num.filter(near).agg(*outs)
    res = [F.when(F.col(f"_hi{i}").isNull(), F.col(f"_lo{i}"))
           .otherwise(F.col(f"_lo{i}") + F.col(f"_f{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"{prefix}{i}")
           for i in range(len(probs))]
    return g.select(*by, *res)


def lead_criteria(leads: DataFrame, as_of="2026-01-01") -> DataFrame:
    """Purchase criteria per customer file: age quartiles and the most
    common genders (2), education levels (3) and income bands (5).

    Ages take few distinct values, so Spark's exact ``percentile`` (a
    value -> count map per group) stays small.
    """
    from leadspark.functions.dates import age_from_yyyymm
    files = leads.select("file_id").distinct()
    ages = leads.select("file_id", age_from_yyyymm("dateofbirth", as_of).alias("age")) \
        .filter(F.col("age").isNotNull()) \
        .groupBy("file_id").agg(F.percentile("age", F.array(F.lit(0.25), F.lit(0.75))).alias("_q"))
    out = files.join(ages, "file_id", "left").select(
        "file_id", F.col("_q")[0].cast("double").alias("age_q1"), F.col("_q")[1].cast("double").alias("age_q3"))
    for col, k, name in [("demo_gender", 2, "genders"), ("education", 3, "education"),
                         ("householdincome", 5, "incomes")]:
        t = top_values(leads, "file_id", col, k).withColumnRenamed(col, name)
        out = out.join(t, "file_id", "left").withColumn(
            name, F.coalesce(F.col(name), F.array().cast("array<string>")))
    return out
