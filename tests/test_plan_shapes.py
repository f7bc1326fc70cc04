"""Plan properties that matter at scale: filters reach the parquet scan,
top-k per group is limited before the shuffle, positions within a group
come from a global range-partitioned sort, and the streaming ingest ends
equal to the batch parse."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from leadspark.operators import enrich as E
from leadspark.operators.ordering import number_rows
from leadspark.plans import lead_jobs, ledger_jobs, scoring_jobs, stream_jobs
from leadspark.sources.tables import Tables

from tests.conftest import rows_of


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_scan(spark, sf001):
    p = plan(ledger_jobs.credits_used(spark, sf001))
    assert "EqualTo(status,7)" in p
    assert "ReadSchema: struct<file_id:string,email:string,completion_date:timestamp,record_count:string,status:int>" \
        in p


def test_top_k_is_limited_before_shuffle(spark, sf001):
    assert "WindowGroupLimit" in plan(ledger_jobs.ledger_page(spark, sf001))
    assert "WindowGroupLimit" in plan(lead_jobs.file_preview(spark, sf001))


def test_positions_spread_a_hot_group_over_tasks(spark):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        rows = spark.range(20_000).select(F.lit("hot").alias("g"), "id")
        numbered = number_rows(rows, ["g"], ["id"], name="pos")
        tasks = [r["count"] for r in numbered.groupBy(F.spark_partition_id().alias("task")).count().collect()]
    finally:
        spark.conf.set(setting, "true")
    assert sum(tasks) == 20_000 and len(tasks) > 2 and max(tasks) < 12_000


def test_streaming_ingest_equals_batch_parse(spark, sf001):
    assert rows_of(stream_jobs.incremental_upload_ingest(spark, sf001)) == \
        rows_of(lead_jobs.parse_upload_lines(spark, sf001))


def test_county_containment_uses_an_equality_join(spark):
    counties = [("Orange", "CA", "90001"), ("Orange", "FL", "32801"), ("St. John's", "FL", "32003"), ("", "TX", "70001"),
                ("Fort Orange", "CA", "90000"), (None, "CA", "10000"), ("Ora", "CA", "95000")]
    probes = [" orange", "ORA", "an", "n", "", "john's", "orange county", "o", None, "St. ", "orange"]
    zips = spark.createDataFrame(counties, "county_name string, state_id string, zip string")
    asked = [("f", i, None, c, s) for i, (c, s) in enumerate((c, s) for c in probes for s in ("CA", "fl", "", None))]
    leads = spark.createDataFrame(asked, "file_id string, line_no long, property_zip_code string, "
                                         "property_county string, property_state_name_short_code string")
    found = E.zip_from_county(leads, zips)
    assert "NestedLoop" not in plan(found) and "Cartesian" not in plan(found)
    want = {i: min((z for n, t, z in counties if n is not None and c.strip(" ").lower() in n.strip(" ").lower()
                    and s.lower() in t.lower()), default=None)
            for _, i, _, c, s in asked if c is not None and s is not None}
    assert {r.line_no: r.zip for r in found.collect()} == want


def test_leads_travel_with_one_short_key_per_cache(spark, sf001):
    p = scoring_jobs.roofing_qualification_flags(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    matched = re.findall(r"Join LeftOuter, \((_\w+)#\d+ = \1#\d+\)", p)
    assert {"_person", "_property", "_mail"} <= set(matched)


def test_match_keys(spark):
    rows = spark.createDataFrame([("f", 1, "ab", "c"), ("f", 2, "a", "bc"), ("f", 3, None, "c"), ("f", 4, None, "c"), ("f", 5, "ab", "c")],
                                 "file_id string, line_no long, x string, y string")
    rows = rows.select("line_no", E.match_key("x", "y").alias("key"), E.own_match_key("x", "y").alias("own")).orderBy("line_no").collect()
    assert rows[0].key == rows[4].key == rows[0].own != rows[1].key and rows[2].key is None
    assert len(rows[2].own) == len(rows[3].own) == 8 and rows[2].own != rows[3].own
