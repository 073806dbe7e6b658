"""Causes of missing IDs, recruitment times, the contact queue, page comparison and past shortlists, worked by hand."""

# Trial rows, pages and statuses below are made up for the test.

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import master_rows, snapshot_rows
from tests.test_records import PAGE
from trialscope.operators import ingest as IN
from trialscope.plans import coverage, ingest
from trialscope.schema import SCHEMAS

T0 = dt.datetime(2024, 1, 1, 8, 30)


def _save(df, root, name):
    df.coalesce(1).write.parquet(f"{root}/{name}.parquet")


def _at(days: float) -> dt.datetime:
    return T0 + dt.timedelta(days=days)


def test_missing_id_causes(spark, tmp_path):
    root = str(tmp_path)
    _save(master_rows(spark, [dict(sn="202400001"), dict(sn="202400012")]), root, "trial_master")
    _save(snapshot_rows(spark, [dict(sn=" 202400002 ", title="모집중 a", sponsor="Firm"), dict(sn="202400003", title=""), dict(sn="0202400010", title="a", sponsor="Firm")]),
          root, "trial_snapshots")
    pages = [(1, "202400004", "u", T0, PAGE.format(title="t", sponsor="Firm")), (2, "202400005", "u", T0, "<p>menu</p>")]
    _save(spark.createDataFrame(pages, SCHEMAS["trial_pages"]), root, "trial_pages")
    _save(spark.createDataFrame([(1, "a", T0, "clncTestSn\n202400006\n\n".encode())], SCHEMAS["registry_exports"]), root, "registry_exports")
    log = [(202400007, 1, _at(0), "daily", "hit"), (202400007, 1, _at(0), "daily", "hit"), (202400007, 2, _at(5), "daily", "miss"),
           (202400008, 2, _at(1), "full", "miss"), (202400009, 2, _at(1), "full", "skip"), (202400002, 3, _at(2), "full", "hit"), (202400010, 3, _at(2), "full", "HIT")]
    _save(spark.createDataFrame(log, SCHEMAS["fetch_log"]), root, "fetch_log")
    found = {r.sn_num % 100: tuple(r)[1:] for r in coverage.missing_id_causes(spark, root).collect()}
    none = ("untried", 0, None)
    assert found == {2: ("stored", 1, _at(2)), 3: ("absent", 0, None), 4: ("stored", 0, None), 5: ("absent", 0, None), 6: ("stored", 0, None),
                     7: ("lost", 2, _at(5)), 8: ("absent", 1, _at(1)), 9: none, 10: none, 11: none}


def test_sponsor_queue(spark):
    leads = [("premium", "1", "A", "데이터없음", 50.0), ("premium", "1", "A", "데이터없음", 50.0), ("premium", "2", "A ", "컨택필요", 70.0), ("premium", "10", "A", "", 70.0),
             ("premium", "3", "B", "데이터없음", 90.0), ("recruiting", " 3", "B", " 컨택중 ", 90.0), ("premium", "4", "B", "데이터없음", 70.0),
             ("premium", "x", "C", "데이터없음", 70.0), ("premium", "5", "C", "데이터없음", 70.0), ("premium", "6", " ", "데이터없음", 99.0), ("recruiting", "7", "D", "데이터없음", 99.0)]
    rows = spark.createDataFrame(leads, "view string, sn string, sponsor string, contact_status string, total_score_custom double")
    found = {tuple(r) for r in IN.sponsor_queue(rows, rows.where("view = 'premium'")).collect()}
    assert found == {("A", 3, 0, "2", 70.0), ("B", 1, 1, "4", 70.0), ("C", 2, 0, "5", 70.0)}


def test_export_load_takes_the_earliest_record_and_keeps_site_numbers(spark, tmp_path):
    root = str(tmp_path)
    _save(master_rows(spark, []), root, "trial_master")
    head = "clncTestSn,임상시험명,임상시험 의뢰자,실시기관3,실시기관30,실시기관31,조회수,등록일자,크롤링일시\n"
    late = head + "202400001,종료 late,Firm,,,,,,2020-01-01 00:00:00\n202400002,종료 b,Firm,,,,,,\n"
    early = head + " 202400001 ,모집중 early,Firm,가람병원 내과,나람의원,다람의원,12,2024-02-03,2024-01-01 00:00:00\n202400001,모집중 second,Firm,,,,,,\n202400002,,,,,,,,\n"
    files = [(1, "late", _at(9), late.encode()), (2, "early", _at(1), early.encode("cp949"))]
    _save(spark.createDataFrame(files, SCHEMAS["registry_exports"]), root, "registry_exports")
    only, = ingest.load_export_files(spark, root).collect()  # the earliest record of the other trial is a dummy
    assert (only.sn, only.title, only.status, only.views, only.registered_on) == ("202400001", "early", "모집중", "12", "2024-02-03")
    assert len(only) == 49 and {c: v for c, v in only.asDict().items() if c.startswith("site_") and v} == {"site_3": "가람병원", "site_30": "나람의원"}
