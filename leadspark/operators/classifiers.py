"""Comparison of response classifiers, and training rows made between responders."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier, NaiveBayes, RandomForestClassifier
from pyspark.ml.feature import UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadspark.operators.models import KEY, feature_pipeline, lead_features
from leadspark.operators.neighbours import nearest
from leadspark.operators.ordering import number_rows
from leadspark.operators.sampling import row_uniform
from leadspark.session import checkpoint_root

NEIGHBOURS = 5
#: Features in which neighbours are searched: those that differ most between responders and others.
NEIGHBOUR_FEATURES = 4


def tree_and_bayes_models(seed: int) -> dict:
    """The candidate estimators by name."""
    return {"boosted_trees": GBTClassifier(maxDepth=4, maxIter=20, seed=seed),
            "random_forest": RandomForestClassifier(maxDepth=6, numTrees=40, seed=seed),
            "decision_tree": DecisionTreeClassifier(maxDepth=6, seed=seed),
            "naive_bayes": NaiveBayes(modelType="gaussian")}


def split_labelled(leads: DataFrame, share: float, seed: int) -> DataFrame:
    """Model columns and 0/1 ``label`` of labelled leads; ``held_out`` marks ``share`` of each label's rows."""
    columns = [c for c in lead_features(leads).columns if c not in leads.columns]
    rows = lead_features(leads.where("inquiry is not null")).select(
        *columns, (F.col("inquiry") == 1).cast("double").alias("label"), row_uniform(seed, *KEY).alias("_chance"))
    placed = number_rows(rows, ["label"], ["_chance"], name="_place")
    sizes = rows.groupBy("label").agg(F.count(F.lit(1)).alias("_rows"))
    return (placed.join(F.broadcast(sizes), "label").withColumn("held_out", F.col("_place") <= F.floor(F.col("_rows") * share))
            .select(*columns, "label", "held_out"))


def neighbour_probability(train: DataFrame, test: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """``test`` with ``p``, the share of responders among the ``k`` nearest training rows."""
    point = vector_to_array("nearest_features").alias("vec")
    near = nearest(test.select(point), train.select(point, F.col("label").alias("hits")), k)

    def total(field: str) -> Column:
        return F.aggregate("near", F.lit(0).cast("long"), lambda a, b: a + b[field])

    p = near.select(F.col("query").alias("vec"), (total("hits") / total("n")).alias("p"))
    return test.select("label", point).join(p, "vec").select("label", "p")


def confusion(scored: DataFrame, threshold: float) -> DataFrame:
    """Counts by predicted (``p`` at least ``threshold``) and true label, with rates in percent."""
    yes, truth = F.col("p") >= threshold, F.col("label") == 1
    counts = scored.agg(*[F.count(F.when(c, 1)).alias(name) for name, c in {
        "tp": yes & truth, "fp": yes & ~truth, "tn": ~yes & ~truth, "fn": ~yes & truth}.items()])
    recall = F.try_divide(100.0 * F.col("tp"), F.col("tp") + F.col("fn"))
    accuracy = F.try_divide(100.0 * (F.col("tp") + F.col("tn")), F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn"))
    return counts.select("*", recall.alias("recall"), accuracy.alias("accuracy"), ((2 * recall + accuracy) / 3).alias("weighted"))


def compare_classifiers(leads: DataFrame, held_out: float = 0.25, seed: int = 7) -> DataFrame:
    """One row per classifier, all trained and tested on the same labelled leads.

    A lead is predicted to respond if a model finds that likelier than the share
    of responders in the training rows; most leads don't respond, so a limit of
    one half would hardly find any. If the training rows hold one label only,
    all models predict that label.
    """
    checkpoint_root(leads.sparkSession)
    rows = split_labelled(leads, held_out, seed).checkpoint()
    train, test = rows.where("not held_out"), rows.where("held_out")
    rate = train.agg(F.avg("label")).first()[0]
    models = tree_and_bayes_models(seed)
    if rate in (None, 0.0, 1.0):
        scored = {name: test.select("label", F.lit(rate or 0.0).alias("p")) for name in [*models, "nearest_neighbours"]}
        rate = 0.5
    else:
        selector = UnivariateFeatureSelector(featuresCol="features", outputCol="nearest_features", labelCol="label")
        selector.setFeatureType("continuous").setLabelType("categorical").setSelectionThreshold(NEIGHBOUR_FEATURES)
        features = Pipeline(stages=[*feature_pipeline(), selector]).fit(train)
        train, test = (features.transform(side).select("label", "features", "nearest_features").persist() for side in (train, test))
        scored = {name: model.fit(train).transform(test).select("label", vector_to_array("probability")[1].alias("p"))
                  for name, model in models.items()}
        scored["nearest_neighbours"] = neighbour_probability(train, test)
    return reduce(DataFrame.unionByName, [confusion(rows, rate).select(F.lit(name).alias("model"), "*")
                                          for name, rows in scored.items()])


BALANCE_FEATURES = ("equity_percent", "market_price", "lot_acreage")


def oversample_responders(leads: DataFrame, features: tuple = BALANCE_FEATURES, k: int = NEIGHBOURS, seed: int = 7) -> DataFrame:
    """As many made-up responders as it takes to balance the labelled leads.

    Each lies at a random place (``gap``) between a responder and one of its
    ``k`` nearest other responders, by distance in standard deviations. Rows
    without one of the features take no part, and verbatim repeats count once.
    """
    spark = leads.sparkSession
    checkpoint_root(spark)
    values = [F.col(f).cast("double").alias(f) for f in features]
    rows = (leads.where("inquiry is not null")
            .select(*KEY, *values, (F.col("inquiry") == 1).alias("_responds"), F.xxhash64(*leads.columns).alias("_row"))
            .where(reduce(Column.__and__, [F.abs(F.col(f)) < float("inf") for f in features])).distinct().checkpoint())
    found = rows.agg(F.count_if("_responds").alias("responders"), F.count_if(~F.col("_responds")).alias("others"), *[
        F.stddev_pop(F.when(F.col("_responds"), F.col(f))).alias(f) for f in features]).first()
    missing = found.others - found.responders if found.responders > 1 else 0
    scaled = [F.col(f) / found[f] for f in features if found[f]] or [F.lit(0.0)]
    responders = rows.where("_responds").select(*KEY, *features, F.array(*scaled).alias("vec"), row_uniform(seed, "_row").alias("_chance"))
    order = ["_chance", *KEY]
    responders = number_rows(number_rows(responders, [], order, name="place"), ["vec"], order, name="twin").drop("_chance").checkpoint()

    # Rows at one point are told apart by their number there; a row needs to know k + 1 of them at most.
    twins = F.flatten(F.transform("near", lambda point: F.transform(
        F.sequence(F.lit(1).cast("long"), F.least(point["n"], F.lit(k + 1))), lambda i: F.struct(point["vec"].alias("vec"), i.alias("twin")))))
    near = nearest(responders, responders.select("vec"), k + 1).select(F.col("query").alias("vec"), twins.alias("near"))
    itself = F.struct("vec", "twin")
    base = responders.join(near, "vec").select(
        "place", *[F.col(c).alias(f"base_{c}") for c in [*KEY, *features]],
        F.slice(F.filter("near", lambda other: other != itself), 1, k).alias("near"))

    made = spark.range(max(0, missing)).select(
        (F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(max(1, found.responders))) + 1).alias("place"),
        row_uniform(seed + 1, "id").alias("gap"), row_uniform(seed + 2, "id").alias("_pick"))
    pairs = made.join(base, "place").withColumn("near", F.get("near", F.floor(F.col("_pick") * F.size("near")).cast("int")))
    others = responders.select("vec", "twin", *[F.col(c).alias(f"near_{c}") for c in [*KEY, *features]])
    pairs = pairs.select("*", "near.*").join(others, ["vec", "twin"])
    return pairs.select(*[f"{side}_{c}" for side in ("base", "near") for c in KEY], "gap", *[
        (F.col(f"base_{f}") + F.col("gap") * (F.col(f"near_{f}") - F.col(f"base_{f}"))).alias(f) for f in features])
