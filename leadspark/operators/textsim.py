"""TF-IDF weights of lead text (owner name and address words).

Identical documents (verbatim repeated rows) are counted once with a
multiplicity, so term statistics are computed on distinct texts and the
output is expanded back to one set of rows per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadspark.operators.common import bounded_broadcast
from leadspark.session import checkpoint_root

KEY = ["file_id", "line_no"]
TEXT_COLUMNS = ["owner_full_name", "property_address", "property_city", "property_type"]
# A term is a run of two or more Unicode word characters.
TERM_PATTERN = r"(?U)\w{2,}"
#: Terms that are sent to every executor at most; more are joined by a shuffle.
MAX_SENT_TERMS = 2_000_000


def row_text_tfidf(leads: DataFrame, columns: list[str] = TEXT_COLUMNS) -> DataFrame:
    """(file_id, line_no, term, weight): smoothed tf-idf, L2-normalised
    per document; idf = ln((1 + N) / (1 + df)) + 1.

    Texts cross the network once, to meet their copies. Their terms are then
    counted and weighed where the text lies, as the table of terms, which grows
    much slower than the leads, is sent to the texts (up to ``MAX_SENT_TERMS``).
    That is done twice, for a text's norm and for the result, so that a task
    keeps a row per text but never one per term."""
    checkpoint_root(leads.sparkSession)
    texts = leads.select(*KEY, F.concat_ws(" ", *columns).alias("text"))
    terms = F.regexp_extract_all(F.lower("text"), F.lit(TERM_PATTERN), 0)
    df = texts.select(F.explode(F.array_distinct(terms)).alias("term")).groupBy("term") \
        .agg(F.count(F.lit(1)).alias("df")).checkpoint()
    n_docs = texts.agg(F.count(F.lit(1))).scalar()
    known = bounded_broadcast(df, MAX_SENT_TERMS)
    tf = F.size("terms") - F.size(F.array_remove("terms", F.col("term")))
    w = F.col("tf") * (F.log((1 + n_docs) / (1 + F.col("df"))) + 1)

    def weighed(docs: DataFrame) -> DataFrame:
        """A row per text and distinct term, with its weight ``_w`` before scaling."""
        found = docs.withColumn("terms", terms).select("*", F.explode(F.array_distinct("terms")).alias("term"))
        return found.withColumn("tf", tf).drop("terms").join(known, "term").withColumn("_w", w)

    docs = texts.groupBy(*KEY, "text").agg(F.count(F.lit(1)).alias("_mult"))
    normed = weighed(docs).groupBy(*KEY, "text", "_mult").agg(F.sqrt(F.sum(F.col("_w") * F.col("_w"))).alias("norm"))
    j = weighed(normed).withColumn("weight", F.col("_w") / F.col("norm"))
    j = j.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_mult").cast("int"))))
    return j.select(*KEY, "term", F.col("weight").cast("double"))
