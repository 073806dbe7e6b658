"""Intermediate tables and size-checked broadcasts shared by the operators here."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.session import new_work_dir
from trialscope.sources.tables import table_path

#: Largest table, in rows, that is sent whole to every executor.
BROADCAST_ROWS = 200_000


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Corpus table ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared work folder and read back.

    Cuts the lineage: a lost executor's later work restarts from this table,
    and steps that read it several times see the same rows.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``rows`` rows, else as it is.

    Counts at most ``rows + 1`` rows, so call it on a stored or cheap table of
    narrow rows. A larger table is joined by a shuffle.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
