"""Rules that inputs at scale or with unusual values once broke."""

import pytest
from pyspark.sql import functions as F

from leadspark.functions import text as X
from leadspark.operators import enrich, ledger, mapping, names
from leadspark.operators.ordering import number_rows
from leadspark.sources import upload_lines


def test_number_rows_keeps_every_row_with_carried_columns(spark):
    rows = spark.range(400_000).select(
        F.when(F.col("id") % 3 > 0, "hot").otherwise((F.col("id") % 50).cast("string")).alias("g"),
        F.xxhash64("id").alias("o"), F.sha2(F.col("id").cast("string"), 256).alias("carried"))
    got = number_rows(rows, ["g"], ["o"]).groupBy("g").agg(
        F.count("*").alias("n"), F.min("pos").alias("low"), F.max("pos").alias("high"), F.countDistinct("pos").alias("d"))
    got = got.collect()
    assert sum(r.n for r in got) == 400_000
    assert all((r.low, r.high, r.d) == (1, r.n, r.n) for r in got)


@pytest.mark.parametrize("codes,failed", [
    ("AE08,AE05", True), ("AE05,AE08", False), ("AE05", False), ("AE09", True), ("AS01, AS03", True), ("AE05,AS03", False),
    ("AS01", None), ("", None), (None, None)])
def test_address_codes(spark, codes, failed):
    df = spark.createDataFrame([(codes,)], "r string")
    assert df.select(enrich.address_flags("r")["verification_failed"]).first()[0] == failed


def test_long_quoted_fields(spark):
    """The lines are made up for the test."""
    long, doubled = "x" * 1_000_000, '""' * 10_000
    df = spark.createDataFrame([(f'a,"{long}",b',), (f'"{doubled}",,"c,d"',)], "line string")
    first, second = (r[0] for r in df.select(upload_lines.csv_fields("line")).collect())
    assert first == ["a", long, "b"]
    assert second == ['"' * 10_000, "", "c,d"]


def test_white_space_and_flags(spark):
    df = spark.createDataFrame([("1234\n", "Y", "\t a\r")], "z string, f string, t string")
    assert tuple(df.select(X.zip5("z"), X.read_flag("f"), upload_lines.strip("t")).first()) == (None, True, "a")


def test_required_columns_of_a_file_without_mapped_headers(spark):
    df = spark.createDataFrame([("f", "", None, False)], "file_id string, profile string, canonical string, mapped boolean")
    row = mapping.required_columns_check(df).first()
    assert not row.ok and sorted(row.missing) == sorted(mapping.REQUIRED_GENERIC)


def test_completion_dates_reach_the_scan(spark, sf0001, capsys):
    uploads = spark.read.parquet(f"{sf0001}/upload_files.parquet")
    accounts = spark.read.parquet(f"{sf0001}/accounts.parquet")
    for report in (ledger.credits_used(uploads), ledger.cycle_credits(accounts, uploads)):
        report.explain("formatted")
        pushed = [line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line]
        assert any("GreaterThanOrEqual(completion_date" in line for line in pushed)


def test_owner_classes(spark):
    owners = {"ANN LEE": "person", "OAK HOMES LLC": "business", "LEE LIVING TRUST": "trust", "CITY OF OAKS": "public", " ": "unknown"}
    df = spark.createDataFrame([(n,) for n in owners], "n string")
    assert [r[0] for r in df.select(names.entity_flags("n")["entity_type"]).collect()] == list(owners.values())
