"""Cleaning of crawled rows on hand-worked cases."""

# Titles, sponsors, sites and periods below are made up for the test.

from __future__ import annotations

from pyspark.sql import functions as F

from tests.helpers import snapshot_rows
from trialscope.functions.periods import month_text
from trialscope.operators import clean as CL


def _months(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "p string")
    return [r[0] for r in df.select(month_text(F.col("p"))).collect()]


def test_month_pieces(spark):
    assert _months(spark, ["2024.3.5", "2024-03", "2024 년 3 월", "20240315"]) == ["2024-03"] * 4
    assert _months(spark, ["2024년", "2024"]) == ["2024", "2024"]
    assert _months(spark, ["2024.13"]) == ["2024-13"]
    assert _months(spark, ["20243", "미정", "", None]) == [None, None, None, None]


def test_split_period(spark):
    rows = [dict(sn=str(i), period=p) for i, p in enumerate(
        ["2025년 01월 ~ 2026년 06월", "2024.03.15 - 2025.06.30", "2024-03 ~ 2025-06", "2024/03", None, "  "])]
    got = {r["sn"]: (r["start_month"], r["end_month"])
           for r in CL.split_period(snapshot_rows(spark, rows)).collect()}
    assert got == {"0": ("2025-01", "2026-06"), "1": ("2024-03", "2025-06"), "2": ("2024", None),
                   "3": ("2024-03", None), "4": (None, None), "5": (None, None)}


def test_status_prefix(spark):
    rows = [dict(sn="1", title="[모집중] 신약 시험"), dict(sn="2", title="모집중 - 신약 시험"),
            dict(sn="3", title="【모집중】신약 시험"), dict(sn="4", title="신약 시험", status="모집중"),
            dict(sn="5", title="종료 후 추적관찰"), dict(sn="6", title=None),
            dict(sn="7", title="　( 승인완료 ) · 시험 ")]
    got = {r["sn"]: (r["status"], r["title"])
           for r in CL.split_status_title(snapshot_rows(spark, rows)).collect()}
    assert got["1"] == got["2"] == got["3"] == ("모집중", "신약 시험")
    assert got["4"] == ("", "신약 시험")
    assert got["5"] == ("종료", "후 추적관찰")
    assert got["6"] == ("", None)
    assert got["7"] == ("승인완료", "시험")


def test_site_names(spark):
    df = spark.createDataFrame([("\"가나대학교병원 암센터, 서울\"",), ("다라의원 원장",), ("마바센터, 부산",),
                                (None,), ("병원",)], "n string")
    got = [r[0] for r in df.select(CL.site_name(F.col("n"))).collect()]
    assert got == ["가나대학교병원", "다라의원", "마바센터", None, "병원"]


def test_garbage_and_dummy(spark):
    long_title = "가" * 301
    rows = [dict(sn="1", title="임상시험 정보 목록으로", sponsor="a", phase="1상", approved_on="2024-01-01"),
            dict(sn="2", title=long_title, sponsor="a"),
            dict(sn="3", title="", sponsor="a"),
            dict(sn="4", title="임상시험 정보 분석", sponsor="a"),
            dict(sn="5", title="가" * 300, sponsor="a"),
            dict(sn="6", title="[모집중] 좋은 제목"),
            dict(sn="7", title="좋은 제목", sponsor="가나제약")]
    snaps = snapshot_rows(spark, rows)
    flags = {r["sn"]: r["garbage"] for r in CL.flag_garbage_titles(snaps).collect()}
    assert flags == {"1": True, "2": True, "3": True, "4": False, "5": False, "6": False, "7": False}
    kept = sorted(r["sn"] for r in CL.drop_dummy_rows(snaps).collect())
    assert kept == ["4", "5", "7"]


def test_clean_keeps_repeats_and_report(spark):
    site = {"name": "가나병원 내과", "contact": "김", "extra": "x"}
    row = dict(sn="1", batch_id=1, title="[모집중] 제목", sponsor="가나제약", sites=[site, site])
    snaps = snapshot_rows(spark, [row, row, dict(sn="2", title="목록으로 임상시험 정보")])
    clean = CL.clean_output(CL.clean_trials(snaps))
    rows = clean.collect()
    assert len(rows) == 2 and rows[0]["sites"] == ["가나병원", "가나병원"]
    assert "fetched_at" not in clean.columns
    rep = CL.cleaning_report(snaps).first()
    assert (rep["rows_in"], rep["rows_out"], rep["dummy_rows_removed"]) == (3, 2, 1)
    assert (rep["max_sites"], rep["site_columns_dropped"]) == (2, 5)


def test_master_layout_by_name(spark):
    snaps = snapshot_rows(spark, [dict(sn=" 7 ", batch_id=1, title="모집중 제목", sponsor="가나제약",
                                       sites=[{"name": f"{i}병원", "contact": None, "extra": None}
                                              for i in range(7)])])
    r = CL.conform_master_layout(CL.clean_trials(snaps)).first()
    assert r["sn"] == "7" and r["status"] == "모집중" and r["site_5"] == "4병원"
    assert r["views"] == "" and r["registered_on"] == "" and r["location"] == ""


def test_layouts(spark):
    sites = [{"name": f"{i}병원", "contact": None, "extra": None} for i in range(32)]
    snaps = snapshot_rows(spark, [dict(sn="1", batch_id=1, title="모집중 제목", sponsor="가", sites=sites)])
    clean = CL.clean_trials(snaps)
    assert len(CL.conform_schema(clean, "daily").columns) == 24
    full = CL.conform_schema(clean, "full")
    assert len(full.columns) == 49 and full.first()["site_30"] == "29병원"
    assert CL.conform_schema(clean, "brief").columns == ["sn", "title", "sponsor", "phase", "status"]


def test_merge_keep_first_sources(spark):
    from trialscope.operators.ingest import merge_keep_first

    a = spark.createDataFrame([("1", "old", 0), ("2", "old", 1)], "sn string, v string, ordinal long")
    b = spark.createDataFrame([("2", "new", 0), ("3", "new", 1), (None, "x", 2), (None, "y", 3)],
                              "sn string, v string, ordinal long")
    got = {r["sn"]: r["v"] for r in merge_keep_first([a, b]).collect()}
    assert got == {"1": "old", "2": "old", "3": "new", None: "x"}
    got = {r["sn"]: r["v"] for r in merge_keep_first([b, a]).collect()}
    assert got == {"1": "old", "2": "new", "3": "new", None: "x"}


def test_iso_range_option(spark):
    snaps = snapshot_rows(spark, [dict(sn="1", period="2024-03 ~ 2025-06"), dict(sn="2", period="2024.03.15 - 2025.06.30"),
                                  dict(sn="3", period="2025년 01월 ~ 2026년 06월")])
    got = {r["sn"]: (r["start_month"], r["end_month"]) for r in CL.split_period(snaps, iso_ranges=True).collect()}
    assert got == {"1": ("2024-03", "2025-06"), "2": ("2024-03", "2025-06"), "3": ("2025-01", "2026-06")}


def test_normalize_sites_and_expected_columns(spark):
    import pytest

    from trialscope.sources.tables import ensure_columns

    snaps = snapshot_rows(spark, [dict(sn="1", sites=[{"name": " '가나병원 내과' ", "contact": "x", "extra": None},
                                                      {"name": None, "contact": None, "extra": None}])])
    assert CL.normalize_sites(snaps).first()["sites"] == ["가나병원", None]
    assert ensure_columns(snaps, ["sn", "sites"]) is snaps
    with pytest.raises(ValueError, match="views"):
        ensure_columns(snaps, ["sn", "views"])


def test_profile_reports_absent_columns(spark):
    from trialscope.operators.profile import profile_table

    df = spark.createDataFrame([("1", " "), (None, None), ("", "x")], "sn string, title string")
    r = profile_table(df, ["sn", "status", "title"]).first()
    assert (r["row_count"], r["column_count"], r["filled_rows"], r["blank_cells"]) == (3, 2, 2, 4)
    assert r["missing_columns"] == ["status"]
