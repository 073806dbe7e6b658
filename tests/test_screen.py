"""Lead-list screens on hand-worked cases."""

# Trial rows below are made up for the test.

from __future__ import annotations

from tests.helpers import master_rows
from trialscope.operators import screen


def _flag(spark, fn, col, rows):
    return [r[col] for r in fn(master_rows(spark, rows)).orderBy("sn").collect()]


def test_healthy_volunteer(spark):
    rows = [dict(sn="1", title="환자 대상 약동학 평가"), dict(sn="2", phase="be"), dict(sn="3", title="환자")]
    assert _flag(spark, screen.flag_healthy_volunteer, "healthy_volunteer", rows) == [True, True, False]


def test_investigator_led(spark):
    rows = [dict(sn="1", sponsor="가나대학교병원"), dict(sn="2", title="IIT 연구"),
            dict(sn="3", sponsor="가나제약", title="iit 연구", phase="3상")]
    assert _flag(spark, screen.flag_investigator_led, "investigator_led", rows) == [True, True, False]


def test_phase2_plus(spark):
    phases = ["1/2상", "2a상", "iii상", "4상", "1상", "I상", "Phase 3", "2 상", ""]
    rows = [dict(sn=str(i), phase=p) for i, p in enumerate(phases)]
    assert _flag(spark, screen.flag_phase2_plus, "phase2_plus", rows) == [True] * 4 + [False] * 5


def test_domestic_and_duration(spark):
    rows = [dict(sn="1", target="300(40)", start_month="2024-01", end_month="2025-01"),
            dict(sn="2", target="120", start_month="2024-01", end_month="2024-12"),
            dict(sn="3", target="3,000(1,200)", start_month="2024-01", end_month="2023-01"),
            dict(sn="4", target="300(40명)", start_month="2024-01", end_month="2026")]
    df = screen.study_duration(screen.domestic_enrollment(master_rows(spark, rows))).orderBy("sn")
    got = [(r["domestic_target"], r["duration_months"]) for r in df.collect()]
    assert got == [(40, 12), (0, 11), (0, 0), (0, 0)]
