"""Keyed merges, master loads and lead views."""

# Trial rows and contact statuses below are made up for the test.

from __future__ import annotations

import datetime as dt
import os

from tests.helpers import master_rows, snapshot_rows
from trialscope.operators import clean as CL
from trialscope.operators import ingest as IN
from trialscope.sources.tables import with_stored_order

T0 = dt.datetime(2024, 1, 1)


def _ordered_master(spark, tmp_path, rows):
    path = os.path.join(str(tmp_path), "master")
    master_rows(spark, rows).coalesce(1).write.parquet(path)
    return with_stored_order(spark.read.schema(master_rows(spark, []).schema).parquet(path))


def test_new_trials_keeps_batch_repeats(spark):
    master = master_rows(spark, [dict(sn="1"), dict(sn="2")])
    batch = snapshot_rows(spark, [dict(sn=" 2 "), dict(sn="3"), dict(sn="3"), dict(sn="")])
    assert sorted(r["sn"] for r in IN.new_trials(batch, master).collect()) == ["3", "3"]


def test_load_keeps_first_fetched(spark):
    master = master_rows(spark, [dict(sn="1"), dict(sn="2")])
    snaps = snapshot_rows(spark, [
        dict(sn="3", batch_id=2, fetched_at=T0, title="모집중 나중", sponsor="가"),
        dict(sn="3", batch_id=1, fetched_at=T0, title="모집중 먼저", sponsor="가"),
        dict(sn="3", batch_id=0, fetched_at=T0 + dt.timedelta(days=1), title="모집중 늦게", sponsor="가"),
        dict(sn=" 2 ", batch_id=1, fetched_at=T0, title="승인완료 기존", sponsor="가")])
    rows = IN.rows_to_append(CL.clean_trials(snaps), master).collect()
    assert [(r["sn"], r["title"], r["status"]) for r in rows] == [("3", "먼저", "모집중")]


def test_merge_precedence(spark, tmp_path):
    master = _ordered_master(spark, tmp_path, [dict(sn="1", title="old"), dict(sn="2", title="old"),
                                               dict(sn="2", title="older copy")])
    snaps = snapshot_rows(spark, [
        dict(sn="2", batch_id=1, fetched_at=T0, title="new", sponsor="가"),
        dict(sn="3", batch_id=1, fetched_at=T0, title="new", sponsor="가")])
    clean = CL.clean_trials(snaps)
    refreshed = {r["sn"]: r["title"] for r in IN.upsert_refresh(master, clean).collect()}
    assert refreshed == {"1": "old", "2": "new", "3": "new"}
    requested = spark.createDataFrame([(2,), (3,)], "sn_num long")
    filled = {r["sn"]: r["title"] for r in IN.backfill(master, clean, requested).collect()}
    assert filled == {"1": "old", "2": "old", "3": "new"}


def test_refresh_joins_once_and_keeps_odd_rows(spark, tmp_path):
    master = _ordered_master(spark, tmp_path, [
        dict(sn=None, title="no key"), dict(sn=" ", title="blank"), dict(sn="1 ", title="old", views="7", registered_on=None),
        dict(sn="1", title="copy", views="8"), dict(sn="4", title=None)])
    snaps = snapshot_rows(spark, [
        dict(sn=" 1", batch_id=1, fetched_at=T0, title="new", sponsor="가"), dict(sn="1", batch_id=2, fetched_at=T0, title="newer", sponsor="가"),
        dict(sn="3", batch_id=1, fetched_at=T0, title="added", sponsor="가"), dict(sn="", batch_id=1, fetched_at=T0, title="blank", sponsor="가"),
        dict(sn=None, batch_id=1, fetched_at=T0, title="none", sponsor="가")])
    refreshed = IN.upsert_refresh(master, CL.clean_trials(snaps))
    assert sorted((r.sn, r.title, r.sponsor, r.views, r.registered_on) for r in refreshed.collect()) == [
        ("", "blank", "", "", ""), ("", "no key", "", "", ""), ("1", "newer", "가", "7", ""), ("3", "added", "가", "", ""), ("4", "", "", "", "")]
    assert refreshed._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_contacts_carried_per_view(spark):
    contacts = spark.createDataFrame(
        [("premium", "1", "컨택중", 1), ("premium", "2", None, 2), ("premium", "9", "계약완료", 3),
         ("recruiting", "3", "계약완료", 1), ("premium", " 1 ", "컨택필요", 4)],
        "view string, sn string, contact_status string, ordinal long")
    views = spark.createDataFrame([("premium", "1"), ("premium", "2"), ("premium", "3")], "view string, sn string")
    got = {r["sn"]: r["contact_status"] for r in IN.carry_contact_status(views, contacts).collect()}
    assert got == {"1": "컨택필요", "2": "", "3": "데이터없음"}


def test_initial_load_is_idempotent(spark, sf_small, tmp_path):
    from trialscope.plans import ingest
    from trialscope.sources.tables import snapshots

    work = str(tmp_path)
    first = ingest.initial_master_load(spark, sf_small, work)
    n = first.count()
    assert n == first.select("sn").distinct().count() and n > 0
    clean = CL.clean_trials(snapshots(spark, sf_small))
    again, report = ingest.load_new_trials(spark, sf_small, clean, work, "again")
    assert again.count() == 0 and report["new"] == 0


def test_status_changes(spark):
    snaps = snapshot_rows(spark, [
        dict(sn="1", batch_id=1, fetched_at=T0, title="승인완료 a", sponsor="가"),
        dict(sn="1", batch_id=2, fetched_at=T0 + dt.timedelta(days=1), title="승인완료 a", sponsor="가"),
        dict(sn="1", batch_id=3, fetched_at=T0 + dt.timedelta(days=2), title="모집중 a", sponsor="가"),
        dict(sn="1", batch_id=3, fetched_at=T0 + dt.timedelta(days=2), title="모집중 a", sponsor="가"),
        dict(sn="1", batch_id=4, fetched_at=T0 + dt.timedelta(days=3), title="a", sponsor="가")])
    got = [(r["previous_status"], r["status"])
           for r in IN.status_changes(CL.clean_trials(snaps)).orderBy("fetched_at").collect()]
    assert got == [(None, "승인완료"), ("승인완료", "모집중"), ("모집중", "")]


def test_export_order(spark, sf_small, tmp_path):
    from trialscope.plans import ingest

    out = ingest.export_master_csv(spark, sf_small, str(tmp_path / "export"))
    rows = out.orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(1, len(rows) + 1))
    nums = [int(r["sn"].strip()) for r in rows if r["sn"].strip().isdigit()]
    assert nums == sorted(nums)
    parts = sorted((tmp_path / "export" / "csv").glob("part-*.csv"))
    assert parts[0].read_bytes().startswith(b"sn,status,title,")


def test_load_fails_without_master_and_writes_nothing(spark, sf_small, tmp_path):
    import pytest

    from trialscope.plans import ingest
    from trialscope.sources.sinks import path_exists

    store = str(tmp_path / "store")
    clean = CL.clean_trials(snapshot_rows(spark, [dict(sn="1", batch_id=1, fetched_at=T0, title="모집중 a",
                                                       sponsor="가")]))
    with pytest.raises(Exception):
        ingest.load_new_trials(spark, str(tmp_path / "no_such_tables"), clean, store, "load")
    assert not path_exists(spark, store)


def test_empty_view_is_published_empty(spark, tmp_path):
    from trialscope.plans import ingest

    # No row passes the premium screens, so the premium view is empty.
    master = master_rows(spark, [dict(sn="1", status="모집중", phase="1상"), dict(sn="2", status="승인완료")])
    contacts = spark.createDataFrame([("premium", "9", "컨택중", 1)],
                                     "view string, sn string, contact_status string, ordinal long")
    version = ingest.publish_views(spark, master, contacts, str(tmp_path))
    assert spark.read.parquet(f"{version}/premium").count() == 0
    assert spark.read.parquet(f"{version}/recruiting").count() == 1
    assert spark.read.parquet(f"{version}/approved").count() == 1


def test_export_parts_follow_key_order(spark, sf_mid, tmp_path):
    import csv as pycsv

    from trialscope.plans import ingest

    out = ingest.export_master_csv(spark, sf_mid, str(tmp_path / "export"))
    keys = []
    for part in sorted((tmp_path / "export" / "csv").glob("part-*.csv")):
        with open(part, newline="", encoding="utf-8") as fh:
            keys += [row["sn"] for row in pycsv.DictReader(fh)]
    assert keys == [r["sn"] for r in out.orderBy("position").collect()]
