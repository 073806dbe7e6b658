"""Jobs that depend on the master's stored row order, checked against plain pandas versions."""

from __future__ import annotations

import os

import pandas as pd
import pytest
import pyarrow.parquet as pq

from tests.sqlcheck import spark_rows
from trialscope.operators import clean as CL
from trialscope.plans import ingest
from trialscope.schema import MASTER_COLUMNS
from trialscope.sources.tables import snapshots

WS = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())


def _strip(v):
    return v.strip(WS) if isinstance(v, str) else v


def _master_pd(sf_dir):
    """The master in stored (file) order, as pandas reads it."""
    return pq.read_table(os.path.join(sf_dir, "trial_master.parquet")).to_pandas()


def _clean_pd(spark, sf_dir):
    """Cleaned snapshots (the cleaning itself is checked against SQL elsewhere)."""
    rows = [r.asDict() for r in CL.clean_trials(snapshots(spark, sf_dir)).collect()]
    return pd.DataFrame(rows)


def _laid(clean):
    out = pd.DataFrame({"sn": clean["sn"].map(lambda v: _strip(v) if v is not None else "")})
    for c in MASTER_COLUMNS[1:17]:
        out[c] = clean[c].fillna("") if c in clean else ""
    for i in range(1, 6):
        out[f"site_{i}"] = clean["sites"].map(lambda s, i=i: (s[i - 1] if s is not None and len(s) >= i else None)
                                             or "")
    out["views"] = ""
    out["registered_on"] = ""
    out["fetched_at"] = clean["fetched_at"]
    out["batch_id"] = clean["batch_id"]
    return out[out["sn"] != ""]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stale_status_matches_pandas(spark, data_root, folder):
    sf_mid = os.path.join(data_root, folder)
    master = _master_pd(sf_mid)
    master["k"] = master["sn"].map(_strip)
    first = master[master["k"].fillna("") != ""].drop_duplicates("k", keep="first")
    clean = _clean_pd(spark, sf_mid)
    clean["k"] = clean["sn"].map(_strip)
    clean = clean[clean["k"].fillna("") != ""]
    latest = (clean.sort_values(["k", "fetched_at", "batch_id", "status"])
              .groupby("k").tail(1).set_index("k"))
    want = set()
    for _, r in first.iterrows():
        if r["k"] in latest.index:
            ls = latest.loc[r["k"]]
            ms = _strip(r["status"] or "")
            if ms != ls["status"]:
                want.add((r["k"], ms, ls["status"], ls["fetched_at"].to_pydatetime()))
    got = {tuple(x) for x in spark_rows(ingest.stale_master_status(spark, sf_mid))}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_refresh_matches_pandas(spark, data_root, folder, tmp_path):
    sf_mid = os.path.join(data_root, folder)
    master = _master_pd(sf_mid)
    master["sn"] = master["sn"].map(lambda v: _strip(v) if v is not None else v)
    current = master.drop_duplicates("sn", keep="first").set_index("sn")
    laid = _laid(_clean_pd(spark, sf_mid))
    fresh = laid.sort_values(["sn", "fetched_at", "batch_id"]).groupby("sn").tail(1).set_index("sn")
    result = {}
    for sn, r in current.iterrows():
        result[sn] = tuple((r[c] if r[c] is not None else "") for c in MASTER_COLUMNS[1:])
    for sn, r in fresh.iterrows():
        row = {c: r[c] for c in MASTER_COLUMNS[1:]}
        if sn in current.index:
            row["views"] = current.loc[sn, "views"]
            row["registered_on"] = current.loc[sn, "registered_on"]
        result[sn] = tuple((row[c] if row[c] is not None else "") for c in MASTER_COLUMNS[1:])
    got = {r["sn"]: tuple(r[c] for c in MASTER_COLUMNS[1:])
           for r in ingest.refresh_master_years(spark, sf_mid, str(tmp_path)).collect()}
    assert got == result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backfill_matches_pandas(spark, data_root, folder, tmp_path):
    sf_mid = os.path.join(data_root, folder)
    master = _master_pd(sf_mid)
    master["sn"] = master["sn"].map(lambda v: _strip(v) if v is not None else v)
    current = master.drop_duplicates("sn", keep="first").set_index("sn")
    keys = sorted({int(k) for k in current.index if isinstance(k, str) and k.isdigit() and k.isascii()})
    by_year = {}
    for k in keys:
        by_year.setdefault(str(k)[:4], []).append(k)
    requested = {n for ks in by_year.values() for a, b in zip(ks, ks[1:]) for n in range(a + 1, b)}
    laid = _laid(_clean_pd(spark, sf_mid))
    laid = laid[laid["sn"].map(lambda s: s.isdigit() and s.isascii() and int(s) in requested)]
    found = laid.sort_values(["sn", "fetched_at", "batch_id"]).groupby("sn").head(1).set_index("sn")
    want = {sn: tuple((r[c] if r[c] is not None else "") for c in MASTER_COLUMNS[1:]) for sn, r in current.iterrows()}
    for sn, r in found.iterrows():
        want.setdefault(sn, tuple(r[c] for c in MASTER_COLUMNS[1:]))
    got = {r["sn"]: tuple(r[c] for c in MASTER_COLUMNS[1:])
           for r in ingest.backfill_missing_trials(spark, sf_mid, str(tmp_path)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_order_matches_pandas(spark, data_root, folder, tmp_path):
    sf_mid = os.path.join(data_root, folder)
    master = _master_pd(sf_mid).fillna("")
    master["_pos"] = range(len(master))
    master["_k"] = master["sn"].map(_strip)
    master["_num"] = master["_k"].map(lambda s: int(s) if s.isdigit() and s.isascii() else None)
    numeric = master[master["_num"].notna()].sort_values(["_num", "_pos"], kind="stable")
    other = master[master["_num"].isna()].sort_values(["sn", "_pos"], kind="stable")
    want = [tuple(r[c] for c in MASTER_COLUMNS) for _, r in pd.concat([numeric, other]).iterrows()]
    got = [tuple(r[c] for c in MASTER_COLUMNS)
           for r in ingest.export_master_csv(spark, sf_mid, str(tmp_path)).orderBy("position").collect()]
    assert got == want


TOKENS = ["", "NA", "N/A", "NULL", "null", "NaN", "nan", "n/a", "None", "#N/A"]


def _records_pd(sf_dir):
    """Every exported record read with pandas: (file_id, record_no, sn, fields)."""
    import io

    files = pq.read_table(os.path.join(sf_dir, "registry_exports.parquet")).to_pandas()
    out = []
    for fid, body in zip(files["file_id"], files["body"]):
        for enc in ("utf-8-sig", "utf-8", "cp949", "euc-kr"):
            try:
                bytes(body).decode(enc)
                break
            except UnicodeDecodeError:
                continue
        df = pd.read_csv(io.BytesIO(bytes(body)), dtype=str, encoding=enc, keep_default_na=False,
                         na_values=TOKENS)
        for i, row in enumerate(df.to_dict("records"), start=1):
            vals = {k: (None if pd.isna(v) else v) for k, v in row.items()}
            sn = vals.pop("clncTestSn", None)
            out.append((int(fid), i, sn, tuple(sorted(vals.items()))))
    return files, out
