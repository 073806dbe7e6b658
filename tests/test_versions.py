"""Versions of the master: jobs in turn, two loads at once, one year refreshed, and statuses that outlive a list."""

# Trial rows and contact statuses below are made up for the test.

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import master_rows, snapshot_rows
from trialscope.operators import clean as CL
from trialscope.plans import ingest, scoring
from trialscope.sources import versions as V
from trialscope.sources.tables import scan_master
from trialscope.schema import SCHEMAS

T0 = dt.datetime(2025, 1, 1)
LEAD = dict(sponsor="Firm", phase="3상", period="2024년 01월 ~ 2026년 06월", target="300(40)", disease="고혈압 환자")


def _crawled(sn, title, days=0, batch=1, **more):
    return dict(sn=sn, batch_id=batch, fetched_at=T0 + dt.timedelta(days=days), title=title, sponsor="Firm", **more)


@pytest.fixture
def root(spark, tmp_path):
    folder = str(tmp_path / "tables")
    save = lambda df, name: df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    save(master_rows(spark, [dict(sn="202300001", title="old", views="7"), dict(sn="202300004"), dict(sn=" 202400001 ", title="known"), dict(sn="x", title="other")]), "trial_master")
    save(snapshot_rows(spark, [_crawled("202300002", "모집중 hole"), _crawled("202300001", "종료 newer", 3), _crawled("202400005", "모집중 fresh")]), "trial_snapshots")
    contacts = [("recruiting", "202300002", "컨택중", 5)]
    save(spark.createDataFrame(contacts, SCHEMAS["lead_contacts"]), "lead_contacts")
    return folder


def _held(df) -> dict:
    rows = df.collect()
    assert len({r.sn for r in rows}) == len(rows)
    return {r.sn: r.title for r in rows}


def test_each_job_reads_what_the_one_before_wrote(spark, root, tmp_path):
    store = str(tmp_path / "store")
    filled = _held(ingest.backfill_missing_trials(spark, root, store))
    assert filled == {"202300001": "old", "202300002": "hole", "202300004": "", "202400001": "known", "x": "other"}
    assert [r.sn for r in ingest.initial_master_load(spark, root, store).collect()] == ["202400005"]
    refreshed = ingest.refresh_master_years(spark, root, store)
    assert _held(refreshed) == filled | {"202300001": "newer", "202400005": "fresh"}
    assert {r.sn: r.views for r in refreshed.collect()}["202300001"] == "7"
    exported = ingest.export_master_csv(spark, root, work=store)
    assert [r.sn for r in exported.orderBy("position").collect()] == ["202300001", "202300002", "202300004", "202400001", "202400005", "x"]
    # Every version before stays as it was, and other jobs follow the session's store.
    assert [V.read_version(spark, store, n).job for n in V.versions(spark, store)] == ["backfill_missing_trials", "initial_master_load", "refresh_master_years"]
    spark.conf.set(V.STORE_SETTING, store)
    try:
        assert scoring.score_trials(spark, root).count() == 6
        assert ingest.initial_master_load(spark, root).count() == 0
    finally:
        spark.conf.unset(V.STORE_SETTING)
    assert scan_master(spark, root).count() == 4


def test_two_loads_at_once_add_a_trial_once(spark, root, tmp_path, monkeypatch):
    store, first = str(tmp_path / "store"), []
    publish = V.publish

    def late(spark_, store_, version):
        if not first:  # another load is published just before this one
            first.append(1)
            ingest.initial_master_load(spark, root, store)
        return publish(spark_, store_, version)

    monkeypatch.setattr(V, "publish", late)
    clean = CL.clean_trials(snapshot_rows(spark, [_crawled("202400005", "모집중 mine"), _crawled("202400006", "모집중 mine")]))
    added, report = ingest.load_new_trials(spark, root, clean, store, "second")
    assert [r.sn for r in added.collect()] == ["202400006"] and report == {"processed": 2, "new": 1, "existing": 1}
    assert _held(scan_master(spark, root, store))["202400005"] == "fresh"


def test_refresh_of_one_year_leaves_other_files(spark, root, tmp_path):
    store = str(tmp_path / "store")
    ingest.refresh_master_years(spark, root, store)
    before = V.read_version(spark, store)
    ingest.refresh_master_years(spark, root, store, years=[2023])
    after = V.read_version(spark, store)
    assert not after.original and set(after.years) == {"2023", "2024", "other"}
    assert {y for y in after.years if after.years[y] != before.years[y]} == {"2023"}


def test_contact_statuses_outlive_a_list(spark, root, tmp_path):
    store = str(tmp_path / "store")
    ingest.initial_master_load(spark, root, store)
    ingest.publish_current(spark, root, store)
    # The list is edited elsewhere and comes back without the trial.
    spark.createDataFrame([("recruiting", "202400005", "컨택필요", 1)], SCHEMAS["lead_contacts"]).write.mode("overwrite").parquet(f"{root}/lead_contacts.parquet")
    for _ in range(2):
        views = ingest.publish_current(spark, root, store)
        found = {(r.view, r.sn): r.contact_status for r in spark.read.parquet(f"{views}/all").collect()}
        assert found == {("recruiting", "202300002"): "컨택중", ("recruiting", "202400005"): "컨택필요"}
