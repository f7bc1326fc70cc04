"""Splitting of joint owner names; the single names are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from leadspark.operators import names as N
from leadspark.sources.tables import Tables

KNOWN = [("John", "Smith"), ("Mary", "Smith"), ("Ann", "Lee"), ("Bob", "Ray"), ("Mary", "Jones"), ("John", "Cole")] * 5
CASES = {
    "SMITH JOHN & MARY": ("last_first", "John", "Smith", None, "Mary", "Smith", None),
    "SMITH JOHN T & JONES MARY": ("last_first", "John", "Smith", None, "Mary", "Jones", None),
    "Ann Lee Jr & Bob Ray": ("first_last", "Ann", "Lee", "JR", "Bob", "Ray", None),
    "John and Mary Smith III": ("first_last", "John", "Smith", None, "Mary", "Smith", "III"),
    "Unknown, John": ("last_first", "John", "Unknown", None, None, None, None),
    "Mary Lee & Mary Lee": ("first_last", "Mary", "Lee", None, None, None, None),
    "John": ("first_last", "John", None, None, None, None, None),
    "Ray & Lee Holdings LLC": (None,) * 7, "": (None,) * 7, None: (None,) * 7, " & ": (None,) * 7,
}


@pytest.fixture(scope="module")
def odds(spark):
    return N.word_odds(spark.createDataFrame(KNOWN, "first string, last string"))


def test_owners(spark, odds):
    leads = spark.createDataFrame([("f", i, name) for i, name in enumerate(CASES)], "file_id string, line_no long, owner_full_name string")
    found = {r[2]: tuple(r)[3:] for r in N.split_owners(leads, odds).collect()}
    assert found == CASES


def test_unknown_words_follow_the_file(spark, odds):
    rows = [("a", i, "SMITH JOHN") for i in range(9)] + [("b", i, "John Smith") for i in range(9)]
    rows += [(f, 99, "Orla Quist") for f in "ab"]
    leads = spark.createDataFrame(rows, "file_id string, line_no long, owner_full_name string")
    found = {r.file_id: r.owner_first_name for r in N.split_owners(leads, odds).where("line_no = 99").collect()}
    assert found == {"a": "Quist", "b": "Orla"}


def test_accuracy_on_held_out_leads(spark, sf001):
    """Odds learnt on four fifths of the leads give the names that the others hold in separate columns."""
    t = Tables(spark, sf001)
    held_out = F.pmod(F.xxhash64("file_id", "line_no"), F.lit(5)) == 0
    odds = N.learn_word_odds(t.leads.where(~held_out), t.person_cache)
    truth = t.leads.where(held_out).dropDuplicates(["file_id", "line_no"]).where(
        "owner_first_name is not null and owner_last_name is not null and owner_full_name is not null").select(
        "file_id", "line_no", F.lower(F.trim("owner_first_name")).alias("first"), F.lower(F.trim("owner_last_name")).alias("last"))
    found = N.split_owners(t.leads.where(held_out), odds).dropDuplicates(["file_id", "line_no"]).join(truth, ["file_id", "line_no"])
    share, rows = found.agg(F.avg(((F.lower("owner_first_name") == F.col("first")) & (F.lower("owner_last_name") == F.col("last"))).cast("int")),
                            F.count(F.lit(1))).first()
    assert rows > 200 and share > 0.9, (share, rows)


def test_majority_name_order(spark):
    rows = [("f", 1, "SMITH JOHN", "John", "Smith"), ("f", 2, "LEE ANN", "Ann", "Lee"), ("f", 3, "Bob Ray", "Bob", "Ray"),
            ("g", 1, None, "Ann", None)]
    leads = spark.createDataFrame(rows, "file_id string, line_no long, owner_full_name string, owner_first_name string, owner_last_name string")
    found = {(r.file_id, r.line_no): tuple(r)[2:] for r in N.majority_name_order(leads).collect()}
    assert found == {("f", 1): ("last_first", "last_first", False, "John", "Smith"), ("f", 2): ("last_first", "last_first", False, "Ann", "Lee"),
                     ("f", 3): ("last_first", "first_last", True, "Ray", "Bob"), ("g", 1): ("first_last", None, False, "Ann", None)}
