"""Secrets in documents: a wide search, then a trained filter of its findings.

Everything runs as DataFrame expressions and MLlib inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A run of these signs may be a secret; equals signs belong to it as padding only.
RUN = r"[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=\"'-]))?"
#: Characters before a value that are searched for its name.
CONTEXT = 40
#: Words that often name a secret, and words that often mark a harmless value.
NAMES = "(?i)(key|token|secret|passw|pwd|auth|credential|login)"
HARMLESS = "(?i)(?<![a-z])(example|sample|test|dummy|placeholder|checksum|sha\\d|md5|commit|uuid)"
#: The value of such a name: up to its closing quote or, without quotes, to a
#: blank, ``;``, ``&`` or the quote that starts the next name.
QUOTED = r""""[^"\\]*+(?:\\[\s\S][^"\\]*+)*+"|'[^'\\]*+(?:\\[\s\S][^'\\]*+)*+'"""
BARE = r"""(?:\\?["'])?(?:(?![,)\]}]*+(?:[\s;&]|\z)|,?\\["']|,["'])\S)++"""
#: A name and the sign after it. The value is only looked at, so names inside it are found too.
ASSIGNED = (NAMES + r"""[\w.-]{0,100}+[\\"'\])]*+\s*+(?:=>|[:=]=?+=?+)\s*+(?![\[{]++\\?["'])""" + f"(?=({QUOTED}|{BARE}))")
FEATURES = ["length", "digits", "upper", "lower", "changes", "kinds", "covered", "named", "assigned", "harmless", "in_path"]
#: Labelled findings of each label that the forest learns from.
SAMPLE_PER_LABEL = 5_000
DICTIONARY_WORDS = 200


def frequent_words(docs: DataFrame, text_col: str = "text", words: int = DICTIONARY_WORDS) -> list[str]:
    """The commonest words of 3 to 10 letters over all whole texts."""
    found = docs.select(F.explode(F.split(F.lower(F.col(text_col)), r"[^\p{L}]+")).alias("word"))
    top = (found.where(F.length("word").between(3, 10)).groupBy("word").count()
           .orderBy(F.desc("count"), "word").limit(words))
    return [r.word for r in top.collect()]


def _matches(docs: DataFrame, pattern: str, id_col: str, text_col: str, path_col: str, *more: Column) -> DataFrame:
    """Texts with all matches of a pattern (``found``), the text ``between``
    them, and the number of characters up to the end of each (``ends``, from 0)."""
    text = F.col(text_col)
    sizes = F.zip_with("between", "found", lambda b, f: F.length(b) + F.length(f))
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(path_col).cast("string").alias("path"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                        F.split(text, pattern, -1).alias("between"), *more)
            .where(F.size("found") > 0)
            .withColumn("ends", F.aggregate(sizes, F.array(F.lit(0)), lambda ends, n: F.concat(
                ends, F.array(F.element_at(ends, -1) + n)))))


def _item(column: str, i: Column) -> Column:
    return F.coalesce(F.get(F.col(column), i), F.lit(""))


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source") -> DataFrame:
    """Everything that may be a secret, with the text around it: ``doc_id``,
    ``path``, ``start`` (characters before it), ``value``, ``before`` and
    ``after`` (the next word). These are all long runs, also those joined by
    other signs as in JSON or URLs, and whatever is assigned to one of ``NAMES``.

    A null text has no candidates; repeated rows and null ids are searched alike.
    """
    runs = _matches(docs, RUN, id_col, text_col, path_col)
    around = F.transform("found", lambda run, i: F.struct(
        (F.get("ends", i) + F.length(_item("between", i))).alias("start"), run.alias("value"),
        F.right(F.concat(_item("found", i - 1), _item("between", i)), F.lit(CONTEXT)).alias("before"),
        F.regexp_extract(F.concat(_item("between", i + 1), _item("found", i + 1)), r"^\S*\s+(\S+)", 1).alias("after")))
    return runs.select("doc_id", "path", F.inline(around)).unionByName(
        _assigned_values(docs, id_col, text_col, path_col))


def _assigned_values(docs: DataFrame, id_col: str, text_col: str, path_col: str) -> DataFrame:
    """Values of ``NAMES`` as candidates, whatever their length and signs, but
    for those that are one long run."""
    values = F.regexp_extract_all(F.col(text_col), F.lit(ASSIGNED), F.lit(2)).alias("values")
    named = _matches(docs, ASSIGNED, id_col, text_col, path_col, values)
    around = F.transform("values", lambda value, i: F.struct(
        F.get("ends", i + 1).alias("start"), value.alias("value"),
        F.right(F.concat(_item("between", i), _item("found", i)), F.lit(CONTEXT)).alias("before"),
        F.regexp_extract(F.substring(_item("between", i + 1), F.length(value) + 1, F.lit(2 * CONTEXT)),
                         r"^\S*\s+(\S+)", 1).alias("after")))
    quote = F.regexp_extract("value", r"""^\\?["']""", 0)
    bare = F.regexp_replace("value", r"""^(\\?["'])([\s\S]*?)\1?\z""", "$2")
    return (named.select("doc_id", "path", F.inline(around))
            .select("doc_id", "path", (F.col("start") + F.length(quote)).alias("start"), bare.alias("value"),
                    F.concat("before", quote).alias("before"), "after")
            .where((F.col("value") != "") & ~F.col("value").rlike(f"^(?:{RUN})\\z")))


def looks_harmless() -> Column:
    """A harmless word is near the value, and no telling name between them."""
    return (F.col("before").rlike(f"{HARMLESS}(?![\\s\\S]*{NAMES})")
            | F.concat_ws(" ", "after", "path").rlike(HARMLESS))


def add_features(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Shape of the value, its share of dictionary words, and its surroundings."""
    value, size = F.col("value"), F.length("value")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    shape = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[0-9]+", "0"), "[A-Z]+", "A"), "[a-z]+", "z")
    letters = sorted((w for w in dictionary if w.isalpha()), key=lambda w: (-len(w), w))
    covered = F.length(F.regexp_replace(F.lower(value), "|".join(letters), "")) if letters else size
    flag = lambda c: c.cast("double")
    return (candidates.withColumn("length", size.cast("double")).withColumn("digits", share("[0-9]"))
            .withColumn("upper", share("[A-Z]")).withColumn("lower", share("[a-z]"))
            .withColumn("changes", (F.length(shape) - 1) / size)
            .withColumn("kinds", F.size(F.array_distinct(F.split(value, ""))) / size)
            .withColumn("covered", 1 - covered / size)
            .withColumn("named", flag(F.col("before").rlike(NAMES)))
            .withColumn("assigned", flag(F.col("before").rlike("[=:]>?\\s*\\\\?[\"']?$")))
            .withColumn("harmless", flag(looks_harmless()))
            .withColumn("in_path", flag(F.col("before").rlike("[/\\\\.@]$") | value.contains("/"))))


def fit_filter(findings: DataFrame, dictionary: list[str], per_label: int = SAMPLE_PER_LABEL) -> PipelineModel:
    """Random forest on labelled findings: the columns of ``find_candidates``
    and ``label`` (1 for a secret, 0 for a false alarm). At most ``per_label``
    findings of each label are used, chosen by a hash of their value."""
    findings = findings.where("label in (0, 1)").persist()  # found once for both labels and all trees
    sample = None
    for label in (0, 1):
        some = findings.where(F.col("label") == label).orderBy(F.xxhash64("value"), "value").limit(per_label)
        sample = some if sample is None else sample.unionByName(some)
    rows = add_features(sample, dictionary).select(*FEATURES, F.col("label").cast("double").alias("label"))
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, seed=11, featureSubsetStrategy="sqrt")
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)
    findings.unpersist()
    return model


def scan_secrets(docs: DataFrame, model: PipelineModel, dictionary: list[str], **columns) -> DataFrame:
    """All findings of whole texts with the forest's judgement: ``doc_id``,
    ``start``, ``masked`` (first four characters), ``value_sha256``,
    ``length``, ``probability`` and ``is_secret``. Documents without a
    candidate give no row."""
    judged = model.transform(add_features(find_candidates(docs, **columns), dictionary))
    return judged.select(
        "doc_id", "start", F.concat(F.substring("value", 1, 4), F.lit("...")).alias("masked"),
        F.sha2("value", 256).alias("value_sha256"), F.col("length").cast("int").alias("length"),
        vector_to_array("probability")[1].alias("probability"), (F.col("prediction") == 1).alias("is_secret"))
