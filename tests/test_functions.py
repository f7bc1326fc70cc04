"""Column functions on small hand-built frames, including odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from leadspark.functions import text as X
from leadspark.functions.dates import age_from_yyyymm
from leadspark.functions.ledger import money, row_count


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_zip5(spark):
    vals = ["7901.0", '="07901"', "07901-1234", "079011234", "7901", " 07901 ", "N/A", "", None, "$07,901"]
    assert one_col(spark, vals, X.zip5) == ["07901", "07901", "07901", "07901", "07901", None, None, None,
                                            None, "07901"]


def test_state_code(spark):
    vals = ["NC", "North Carolina", "texas", "district of columbia", "Narnia", None, "N"]
    assert one_col(spark, vals, X.state_code) == ["NC", "NC", "TX", "DC", None, None, None]


def test_title_case_follows_non_letters(spark):
    vals = ["12th AVE", "o'neil st", "ÉLAN rd", None]
    assert one_col(spark, vals, X.title_case) == ["12Th Ave", "O'Neil St", "Élan Rd", None]


def test_clean_and_strip_name(spark):
    # Made-up owner names with hidden markers, accents and salutations.
    vals = ["Mr. John  (hidden) Q Smith", "Zoë  Fenstead", "J", None]
    cleaned = one_col(spark, vals, X.clean_name)
    assert cleaned == ["Mr. John  Q Smith".replace("  ", " "), "Zo Fenstead", "J", None]
    stripped = one_col(spark, cleaned, X.strip_name)
    assert stripped == ["John Smith", "Zo Fenstead", "", None]


def test_suffix(spark):
    vals = ["SMITH JOHN JR.", "Smith, Sr", "DOE III JANE", "ROE V", "VIVIAN LEE", None]
    got = [(r["name"], r["suffix"]) for r in one_col(spark, vals, X.split_suffix)]
    assert got == [("SMITH JOHN", "JR"), ("Smith", "SR"), ("DOE JANE", "III"), ("ROE", "V"),
                   ("VIVIAN LEE", None), (None, None)]


def test_flags(spark):
    vals = ["TRUE", "yes", "0", "No", "", None, "Y", "X", " yes"]
    assert one_col(spark, vals, X.parse_flag) == [True, True, False, False, False, False, None, None, None]
    assert one_col(spark, vals, X.flag_unknown) == [0, 0, 0, 0, 0, 0, 1, 1, 1]


def test_age_from_birth_month(spark):
    vals = ["195203", "1952", "19XX00", "195213", "200001", "200112", None]
    ages = one_col(spark, vals, lambda c: age_from_yyyymm(c, "2026-01-01"))
    assert ages == [73, None, None, None, 26, 24, None]


def test_row_count_and_money(spark):
    assert one_col(spark, ["1,234", " 12 ", "", "NaN", "12a", None], row_count) == [1234, 12, 0, 0, 0, 0]
    got = one_col(spark, ["$1,200.50", "96.26", "", "NaN", "12"], money)
    assert [None if v is None else float(v) for v in got] == [1200.5, 96.26, None, None, 12.0]
