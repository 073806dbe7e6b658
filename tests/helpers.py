"""Small builders for test inputs in the registry's layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trialscope.schema import MASTER_COLUMNS, SCHEMAS


def master_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Master-layout rows; unspecified columns are ""."""
    data = [tuple(r.get(c, "") for c in MASTER_COLUMNS) for r in rows]
    return spark.createDataFrame(data, SCHEMAS["trial_master"])


def snapshot_rows(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Snapshot-layout rows; unspecified columns are NULL (lists empty)."""
    schema = SCHEMAS["trial_snapshots"]
    data = []
    for r in rows:
        vals = []
        for f in schema.fields:
            default = [] if f.name in ("sites", "extras") else None
            vals.append(r.get(f.name, default))
        data.append(tuple(vals))
    return spark.createDataFrame(data, schema)
