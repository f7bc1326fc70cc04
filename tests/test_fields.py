"""Field helpers and file-level helpers on small frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadspark.functions import fields as FD
from leadspark.operators import files as FL


def col_values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_extract_zip_and_email(spark):
    # Made-up addresses and contact text.
    texts = [("711 Cedar Dr, Jacksonville, AL 36265-6031",), ("no zip here 1234",), ("unit 123456",), (None,)]
    assert col_values(spark, texts, "t string", FD.extract_zip("t")) == ["36265", None, None, None]
    mails = [("Contact: Ann.Lee@Example.org;",), ("none",)]
    assert col_values(spark, mails, "t string", FD.clean_email("t")) == ["ann.lee@example.org", None]


def test_swap_and_full_name(spark):
    rows = [("Ann", None, "Bo", "Ray"), (None, "Lee", "Cy", None), ("Ann", "Lee", "Bo", "Ray")]
    got = col_values(spark, rows, "f1 string, l1 string, f2 string, l2 string",
                     FD.swap_owner_names("f1", "l1", "f2", "l2"))
    assert [tuple(r) for r in got] == [("Ann", "Ray", "Bo", "Ray"), ("Cy", "Lee", None, None),
                                       ("Ann", "Lee", "Bo", "Ray")]
    names = [(" ", "Ann", "Lee"), ("ANN LEE", None, None), (None, None, " ")]
    assert col_values(spark, names, "m string, f string, l string", FD.derive_full_name("m", "f", "l")) == \
        ["Ann Lee", "ANN LEE", "UNKNOWN"]


def test_street_dates_and_log_age(spark):
    rows = [("NULL", "2 Elm"), ("1 Oak", "2 Elm"), (" ", None)]
    assert col_values(spark, rows, "a string, b string", FD.first_street("a", "b")) == ["2 Elm", "1 Oak", ""]
    dates = [("03/04/99",), ("3/4/05",), ("12/31/2001",), ("2001-12-31",), (None,)]
    assert col_values(spark, dates, "d string", FD.parse_short_date("d")) == [
        dt.date(1999, 3, 4), dt.date(2005, 3, 4), dt.date(2001, 12, 31), None, None]
    assert col_values(spark, [(0,), (-1,), (None,)], "a int", FD.log_age("a")) == [0.0, None, None]


def test_union_mode_members(spark):
    a = spark.createDataFrame([("f", 1, "x")], "file_id string, line_no long, a string")
    b = spark.createDataFrame([("g", 2, 5)], "file_id string, line_no long, b int")
    assert FL.common_columns([a, b]) == ["file_id", "line_no"]
    assert FL.union_files([a, b]).columns == ["file_id", "line_no", "a", "b"]
    assert FL.union_files([a, b], only_common=True).count() == 2
    m = spark.createDataFrame([("f", "1 Oak St, Town, TX 75001"), ("f", "1 Oak St"), ("f", "2 Elm")],
                              "file_id string, mail_full_address string")
    r = FL.mail_address_mode(m).first()
    assert r["mode"] == "street" and abs(r["not_full_pct"] - 200 / 3) < 1e-9
    c = spark.createDataFrame([("02", 1), ("01", 1), ("03", 2)], "zip string, cluster int")
    assert {r.cluster: r.zips for r in FL.cluster_members(c).collect()} == {1: ["01", "02"], 2: ["03"]}
    z = spark.createDataFrame([(0.0,), (None,), (5.0,)], "amt double")
    assert FL.drop_zero_amounts(z, "amt").count() == 1
