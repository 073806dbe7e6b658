"""Counts, summaries and picks with expected values worked by hand."""

# All rows below are made up for the test.

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import master_rows, snapshot_rows
from trialscope.operators import coverage as C
from trialscope.operators import ingest as IN
from trialscope.operators import screen


def test_distinct_keys(spark):
    master = master_rows(spark, [dict(sn=s) for s in (" 202400001", "202400001", "", "  ", "x")])
    assert {r.sn for r in C.distinct_keys(master).collect()} == {"202400001", "x"}
    assert C.distinct_keys(master.drop("sn")).count() == 0


def test_fetch_outcomes(spark):
    at = dt.datetime(2024, 1, 1)
    rows = [(202300001, 1, at, "full", "hit"), (202300001, 1, at, "full", "hit"), (202300002, 1, at, "full", "miss"),
            (202400001, 1, at, "full", "hit"), (202400001, 2, at, "full", "skip")]
    log = spark.createDataFrame(rows, "sn_num long, run_id long, attempted_at timestamp_ntz, mode string, outcome string")
    assert sorted(tuple(r) for r in C.fetch_outcomes(log).collect()) == [(2023, 1, 1, 0, 1, 1, 0), (2024, 1, 0, 1, 2, 1, 1)]


def test_status_views(spark):
    master = master_rows(spark, [dict(sn="1", status="모집중"), dict(sn="2", status="승인완료"), dict(sn="3", status="종료"), dict(sn="4")])
    assert {(r["view"], r["sn"]) for r in screen.status_views(screen.active_trials(master)).collect()} == {("recruiting", "1"), ("approved", "2")}


def test_invalid_contact_status(spark):
    rows = spark.createDataFrame([("컨택중",), ("컨택중 ",), ("",), (None,), ("later",)], "contact_status string")
    assert {r[0] for r in screen.invalid_contact_status(rows).collect()} == {"컨택중 ", "later"}


def test_reconcile_ids(spark):
    requested = spark.createDataFrame([(202400001,), (202400002,), (202400003,)], "sn_num long")
    fetched = snapshot_rows(spark, [dict(sn=" 202400001", title="모집중 신약 시험"), dict(sn="202400002", title="모집중"), dict(sn="x", title="t")])
    found = {tuple(r) for r in IN.reconcile_ids(requested, fetched).collect()}
    assert found == {(202400001, True), (202400002, False), (202400003, False)}


def test_largest_gaps_and_latest_keys(spark):
    gaps = spark.createDataFrame([(30, 31, 2), (10, 11, 2), (20, 24, 5)], "gap_start long, gap_end long, missing_count long")
    assert [tuple(r) for r in C.largest_gaps(gaps, 2).collect()] == [(1, 20, 24, 5), (2, 10, 11, 2)]
    master = master_rows(spark, [dict(sn=s) for s in ("202400005", " 202400007", "202400007", "x", "202400009", "202400001")])
    assert [tuple(r) for r in C.latest_keys(master, 3).orderBy("position").collect()] == [(1, 202400005), (2, 202400007), (3, 202400009)]


def test_duplicate_master_keys(spark):
    master = master_rows(spark, [dict(sn="1"), dict(sn=" 1"), dict(sn="1", title="t"), dict(sn="2"), dict(sn=""), dict(sn="")])
    assert [tuple(r) for r in C.duplicate_master_keys(master).select("sn", "copies", "distinct_rows").collect()] == [("1", 3, 2)]
    assert master.where(F.col("sn") == "").count() == 2
