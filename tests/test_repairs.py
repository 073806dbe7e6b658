"""Lasting master, pages without end tags, odd CSV files and keys of odd length, worked by hand."""

from __future__ import annotations

import shutil

import pytest

from tests.helpers import master_rows
from trialscope.operators import coverage as C
from trialscope.plans import coverage, ingest
from trialscope.sources.tables import scan_master


@pytest.mark.parametrize("job", [ingest.initial_master_load, ingest.daily_master_update])
def test_second_run_appends_nothing_and_later_jobs_see_new_rows(spark, sf_small, tmp_path, job):
    work = str(tmp_path)
    added = job(spark, sf_small, work).count()
    assert added > 0 and job(spark, sf_small, work).count() == 0
    held = scan_master(spark, sf_small).count()
    assert scan_master(spark, sf_small, work).count() == held + added
    assert ingest.export_master_csv(spark, sf_small, work=work).count() == held + added
    assert ingest.refresh_master_years(spark, sf_small, work).count() == C.distinct_keys(scan_master(spark, sf_small, work)).count()


def test_master_without_keys_is_refused_and_profiled(spark, sf_small, tmp_path):
    root = tmp_path / "tables"
    root.mkdir()
    for name in ("trial_snapshots", "lead_contacts"):
        shutil.copy(f"{sf_small}/{name}.parquet", root)
    master = scan_master(spark, sf_small)
    master.drop("sn", "age").withColumn("note", master.title).write.parquet(f"{root}/trial_master.parquet")
    for job in (ingest.initial_master_load, ingest.daily_master_update):
        with pytest.raises(ValueError, match="sn"):
            job(spark, str(root), str(tmp_path / "work"))
    assert not (tmp_path / "work").exists()
    profile = coverage.table_profile(spark, str(root)).first()
    assert (profile.column_count, profile.missing_columns) == (23, ["sn", "age"])


def test_missing_ids_of_keys_of_odd_length(spark):
    master = master_rows(spark, [dict(sn="20240001"), dict(sn="20340005"), dict(sn="20240004"), dict(sn="20340003")])
    assert sorted(tuple(r) for r in C.missing_ids(master).collect()) == [(20240002, 2024), (20240003, 2024), (20340004, 2034)]


def test_equal_keys_keep_stored_order(spark):
    rows = [("202400017", 1), (" 202400017", 2), ("b", 3), ("202400003", 4), ("a", 5)]
    table = spark.createDataFrame(rows, "sn string, _row int")
    assert [r._row for r in C.sort_by_key(table, ["_row"]).collect()] == [4, 1, 2, 5, 3]
