"""Pages and exported files on their way into the master."""

# The pages, files and names below are made up for the test.

from __future__ import annotations

import datetime as dt

from tests.helpers import master_rows
from trialscope.plans import ingest
from trialscope.schema import SCHEMAS

PAGE = """<h2 class="view-tit">{title}</h2>
<table><tr><th>임상시험 의뢰자<td>{sponsor}<tr><th>임상시험 단계<td>3상<tr><th>비고<td>note</table>
<div id="tab2"><table><tr><td>가람병원 내과<td>Kim<td>x</table></div>"""
AT = dt.datetime(2025, 1, 2, 3, 4, 5)


def _write(df, root, name):
    df.coalesce(1).write.parquet(f"{root}/{name}.parquet")


def test_new_master_rows_from_pages_and_files(spark, tmp_path):
    root, work = str(tmp_path / "tables"), str(tmp_path / "work")
    _write(master_rows(spark, [dict(sn="202400001", title="old")]), root, "trial_master")
    pages = [(1, "202400001", "u", AT, PAGE.format(title="[모집중] known", sponsor="Firm")),
             (2, "202400002", "u", AT, PAGE.format(title="[모집중] fresh", sponsor="Firm")),
             (3, "202400003", "u", AT, "<p>menu</p>")]
    _write(spark.createDataFrame(pages, SCHEMAS["trial_pages"]), root, "trial_pages")
    added = ingest.load_trial_pages(spark, root, work).collect()
    assert [(r.sn, r.status, r.title, r.sponsor, r.phase, r.site_1) for r in added] == [
        ("202400002", "모집중", "fresh", "Firm", "3상", "가람병원")]

    text = ("실시기관2,clncTestSn,임상시험명,임상시험 의뢰자,실시기관1,임상시험 기간\r\n"
            "나람의원,202400002,종료 again,Firm,다람병원,2024-01\r\n나람의원,202400004,종료 other,Firm,다람병원,2024.01.02 - 2025.03.04\r\n")
    _write(spark.createDataFrame([(1, "a.csv", AT, text.encode("cp949"))], SCHEMAS["registry_exports"]), root, "registry_exports")
    added = ingest.load_export_files(spark, root, work).collect()
    assert [(r.sn, r.status, r.title, r.start_month, r.end_month, r.site_1, r.site_2) for r in added] == [
        ("202400004", "종료", "other", "2024-01", "2025-03", "다람병원", "나람의원")]
    assert ingest.load_export_files(spark, root, work).count() == 0
