"""Imports, completed columns, order lists and feature ranking on small rows
that are made up for these tests."""

from __future__ import annotations

import json
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from leadspark.operators import imports as I
from leadspark.operators import ledger as L
from leadspark.operators import stats as ST
from leadspark.sources import tables as T
from tests.conftest import rows_of


def test_payload_cells_keep_values_as_sent(spark):
    sent = [["Name", "Zip", "Name"], [" Ann ", "07901"], ["", None, "Zoë \"Z\"\\", "extra"], ["Name", "Zip", "Name"]]
    df = spark.createDataFrame([("a", json.dumps(sent)), ("b", '[["Name"]]'), ("c", "no json"), ("d", None), ("e", "[]")],
                               "file_id string, payload string")
    got = I.payload_cells(df).orderBy("row_no", "position").collect()
    assert {r.file_id for r in got} == {"a"}
    assert [r.value for r in got] == [" Ann ", "07901", None, "", None, "Zoë \"Z\"\\", "Name", "Zip", "Name"]
    assert [(r.row_no, r.position, r.column_name) for r in got[:3]] == [(1, 0, "Name"), (1, 1, "Zip"), (1, 2, "Name")]


LINES = [("a", 0, "Name,MAIL_ST,Mail City"), ("a", 1, "Ann Lee,texas,Alder"), ("a", 2, " ,TX,"),
         ("b", 0, "mail city,first name,lname,Name "), ("b", 1, "Birch,Bo,,x"), ("b", 2, "Birch,,,y"),
         ("c", 0, "mail/city"), ("d", 1, "no header")]


def lines(spark):
    return spark.createDataFrame(LINES, "file_id string, line_no long, line string")


def test_combined_uploads_keep_common_columns(spark):
    owners = spark.createDataFrame([("a", "x@e.org"), ("a", "x@e.org"), ("b", "x@e.org"), ("c", "y@e.org"), ("d", "x@e.org")],
                                   "file_id string, email string")
    got = I.combine_account_uploads(lines(spark), owners)
    assert rows_of(got, ["email", "file_id", "line_no", "column_name", "value"]) == [
        ("x@e.org", "a", 1.0, "mail_city", "Alder"), ("x@e.org", "a", 1.0, "name", "Ann Lee"),
        ("x@e.org", "a", 2.0, "mail_city", None), ("x@e.org", "a", 2.0, "name", None),
        ("x@e.org", "b", 1.0, "mail_city", "Birch"), ("x@e.org", "b", 1.0, "name", "x"),
        ("x@e.org", "b", 2.0, "mail_city", "Birch"), ("x@e.org", "b", 2.0, "name", "y")]


def test_completed_columns(spark):
    rows = [("a", 1, "New  York NY", 0.5), ("a", 2, "TX", float("nan")), ("a", 3, " ", None), ("b", 1, None, 7000.0)]
    got = I.complete_lead_columns(spark.createDataFrame(rows, "file_id string, line_no long, city_state string, lot_area double"))
    assert rows_of(got) == [("a", 1.0, "New York", "NY", 21780.0), ("a", 2.0, None, "TX", 0.0), ("a", 3.0, None, None, 0.0),
                            ("b", 1.0, None, None, 7000.0)]


LEAD = ["file_id", "line_no", "property_zip_code", "mail_zip_code", "mail_street_address", "mail_city",
        "mail_state_name_short_code", "property_address", "property_city", "property_state_name_short_code",
        "owner_first_name", "owner_last_name", "owner_full_name"]


def test_stored_table_keeps_keys_and_reads_one(spark):
    keys = ["007", "7", "", "a/b=c%", "A", "a", "ü "]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys * 2)], "file_id string, n long")
    path = T.new_folder(spark, "keys", tempfile.mkdtemp(prefix="keys-"))
    assert rows_of(T.write_by(df, "file_id", path)) == rows_of(df)
    one = T.read_by(spark, path, df.schema, "file_id", "a")
    assert sorted(r.n for r in one.collect()) == [5, 12]
    assert "file_id_key" in one._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1][:200]
    assert T.read_by(spark, path, df.schema, "file_id", "b").count() == 0


def test_delivered_rows_are_served_without_opening_their_folders(spark):
    df = spark.createDataFrame([(f"order {i % 40}", i) for i in range(200)], "order_id string, n long")
    path = T.new_folder(spark, "lists", tempfile.mkdtemp(prefix="lists-"))
    rows = T.deliver_by(df, "order_id", path)
    assert "FileScan" not in rows._jdf.queryExecution().executedPlan().toString()
    assert rows_of(rows) == rows_of(df) == rows_of(T.read_by(spark, path, df.schema, "order_id"))
    assert len([f for f in os.listdir(path) if f.startswith("order_id_key=")]) == 40


def test_many_small_folders_are_written_by_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(T, "TASK_ROWS", 50)
    df = spark.createDataFrame([(f"order {i}" if i < 60 else "large", i) for i in range(400)], "order_id string, n long")
    path = T.new_folder(spark, "lists", tempfile.mkdtemp(prefix="lists-"))
    T.deliver_by(df, "order_id", path)
    files = [(folder, f) for folder, _, names in os.walk(path) for f in names if f.endswith(".parquet")]
    assert len({f.split("-")[1] for _, f in files}) > 2
    assert len(files) > 61 and len({folder for folder, _ in files}) == 61
    assert rows_of(T.read_by(spark, path, df.schema, "order_id")) == rows_of(df)


def test_search_pages_and_rejects_unknown_sorts(spark, sf001):
    uploads = T.table(spark, sf001, "upload_files")
    for sort in L.SEARCH_SORTS:
        whole = {r.pos: r.file_id for r in L.ledger_search(uploads, sort=sort, descending=False).collect()}
        page = L.ledger_search(uploads, sort=sort, descending=False, page=2).collect()
        assert sorted(whole) == list(range(1, len(whole) + 1))
        assert {r.pos: r.file_id for r in page} == {p: whole[p] for p in range(11, 21)}
        assert {r.total for r in page} == {len(whole)}
    with pytest.raises(ValueError):
        L.ledger_search(uploads, sort="file_id; --")


def test_feature_ranking_finds_the_telling_feature(spark):
    rows = spark.range(400).select((F.col("id") % 4 == 0).cast("int").alias("label"),
                                   F.when(F.col("id") % 8 < 5, F.when(F.col("id") % 4 == 0, "y").otherwise("n")).alias("telling"),
                                   F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("noise"), F.lit("c").alias("constant"))
    got = {r.feature: r for r in ST.feature_ranking(rows, ["noise", "constant", "telling"]).collect()}
    assert got["telling"].p_rank == got["telling"].importance_rank == 1
    assert got["constant"].p_value == 1.0 and got["constant"].importance == 0.0
    assert math.isclose(sum(r.importance for r in got.values()), 1.0)
    one_class = ST.feature_ranking(rows.filter("label = 0"), ["noise", "telling"]).collect()
    assert {(r.p_value, r.p_rank, r.importance, r.importance_rank) for r in one_class} == {(1.0, 1, 0.0, 1)}
