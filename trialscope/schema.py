"""Column layouts of the registry tables.

The master table and the lead lists are all-string tables whose column order is
something the people who read them rely on, so the layouts are kept
here as ordered name lists and every projection goes through them by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 24-column master layout: 17 trial fields, five site names, views and
# registration date, in the order the master sheet shows them.
MASTER_COLUMNS: list[str] = [
    "sn", "status", "title", "sponsor", "location", "disease_group", "disease",
    "phase", "period", "start_month", "end_month", "sex", "age", "target",
    "approved_on", "modified_on", "inquiry",
    "site_1", "site_2", "site_3", "site_4", "site_5",
    "views", "registered_on",
]


def master_layout(sites: int = 5) -> list[str]:
    """Master column names with ``sites`` site columns (24 columns for 5, 49 for 30)."""
    fields = [c for c in MASTER_COLUMNS if not c.startswith("site_") and c not in ("views", "registered_on")]
    return fields + [f"site_{i}" for i in range(1, sites + 1)] + ["views", "registered_on"]


# Trial fields a crawled snapshot carries besides key, batch, time and sites.
SNAPSHOT_FIELDS: list[str] = [
    "status", "title", "sponsor", "location", "disease_group", "disease", "phase",
    "period", "sex", "age", "target", "approved_on", "modified_on", "inquiry",
]

SITE_STRUCT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("contact", T.StringType()),
    T.StructField("extra", T.StringType()),
])

EXTRA_STRUCT = T.StructType([
    T.StructField("label", T.StringType()),
    T.StructField("value", T.StringType()),
])


def _strings(names: list[str]) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


SCHEMAS: dict[str, T.StructType] = {
    "trial_snapshots": T.StructType(
        [T.StructField("sn", T.StringType()),
         T.StructField("batch_id", T.LongType()),
         T.StructField("fetched_at", T.TimestampNTZType())]
        + _strings(SNAPSHOT_FIELDS)
        + [T.StructField("sites", T.ArrayType(SITE_STRUCT)),
           T.StructField("extras", T.ArrayType(EXTRA_STRUCT))]
    ),
    "trial_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("sn", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("html", T.StringType()),
    ]),
    "trial_master": T.StructType(_strings(MASTER_COLUMNS)),
    "lead_contacts": T.StructType([
        T.StructField("view", T.StringType()),
        T.StructField("sn", T.StringType()),
        T.StructField("contact_status", T.StringType()),
        T.StructField("ordinal", T.LongType()),
    ]),
    "fetch_log": T.StructType([
        T.StructField("sn_num", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("attempted_at", T.TimestampNTZType()),
        T.StructField("mode", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]),
    "registry_exports": T.StructType([
        T.StructField("file_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("exported_at", T.TimestampNTZType()),
        T.StructField("body", T.BinaryType()),
    ]),
}

# The three lead lists the screening publishes.
VIEW_NAMES: list[str] = ["premium", "recruiting", "approved"]

# Korean CSV headers of a crawled record, mapped to column names; the key
# header is the registry's own field name.
CSV_HEADERS: dict[str, str] = {
    "clncTestSn": "sn",
    "진행상태": "status",
    "크롤링일시": "fetched_at",
    "임상시험명": "title",
    "임상시험 의뢰자": "sponsor",
    "소재지": "location",
    "대상질환": "disease_group",
    "대상질환명": "disease",
    "임상시험 단계": "phase",
    "임상시험 기간": "period",
    "성별": "sex",
    "나이": "age",
    "목표 대상자 수(국내)": "target",
    "임상시험 승인일자": "approved_on",
    "최근 변경일자": "modified_on",
    "이용문의": "inquiry",
}

# Header of the record key in exported files.
KEY_HEADER = "clncTestSn"
