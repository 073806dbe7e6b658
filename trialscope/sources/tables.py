"""Readers of the registry tables stored as Parquet under one root folder."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trialscope.schema import SCHEMAS, master_layout
from trialscope.sources.versions import Version, read_version, store_of

#: Columns that tell the stored order of rows.
ORDER = ("_file", "_row")


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one registry table with its declared schema (never inferred).

    Declaring the schema keeps column types stable across files and lets the
    Parquet scan prune columns and push filters down.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def scan_master(spark: SparkSession, root: str, store: str | None = None, sites: int = 5) -> DataFrame:
    """The master table as it is now, with its first ``sites`` site columns (up to 30).

    ``store`` is the folder of the lasting master (see ``sources.versions``);
    by default it is the one that the session names. Without any, this is the
    original table. A table without its key column is an error: with the
    declared schema alone, every key would read as missing.
    """
    store = store_of(spark, store)
    return version_rows(spark, root, store, read_version(spark, store), sites).drop(*ORDER)


def version_rows(spark: SparkSession, root: str, store: str | None, version: Version, sites: int = 5,
                 years: set[str] | None = None) -> DataFrame:
    """Rows of one version of the master, in the layout with ``sites`` site columns and with their stored order.

    The rows of the original table come first, then those of the store in the
    order in which they were added. ``years`` leaves other key years of the
    store unread.
    """
    layout = StructType([StructField(c, StringType()) for c in master_layout(sites)])
    parts = []
    if version.original:
        path = table_path(root, "trial_master")
        held = ensure_columns(spark.read.parquet(path), ["sn"]).columns
        absent = {c: F.lit("") for c in layout.names if c not in held and c.startswith("site_")}
        parts.append((0, with_stored_order(spark.read.schema(layout).parquet(path)).withColumns(absent)))
    if folders := version.folders(years):
        parts.append((1, with_stored_order(spark.read.schema(layout).parquet(*[f"{store}/{f}" for f in folders]))))
    rows = [df.withColumn("_file", F.concat(F.lit(str(rank)), "_file")) for rank, df in parts]
    empty = [] if rows else [spark.createDataFrame([], layout).withColumns({"_file": F.lit(""), "_row": F.lit(0).cast("long")})]
    return reduce(DataFrame.unionByName, rows + empty)


def snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The crawled snapshot table."""
    return read_table(spark, root, "trial_snapshots")


def pages(spark: SparkSession, root: str) -> DataFrame:
    """The stored detail-page table."""
    return read_table(spark, root, "trial_pages")


def contacts(spark: SparkSession, root: str) -> DataFrame:
    """The hand-kept lead-list contact statuses."""
    return read_table(spark, root, "lead_contacts")


def fetch_log(spark: SparkSession, root: str) -> DataFrame:
    """The fetch-attempt log."""
    return read_table(spark, root, "fetch_log")


def exports(spark: SparkSession, root: str) -> DataFrame:
    """The exported CSV files, one file per row."""
    return read_table(spark, root, "registry_exports")


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``: each row's file and position in it, the table's stored order.

    Taken from the Parquet scan's metadata, so the order does not depend on
    how the scan is split over tasks. Call it directly on a table read.
    """
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.row_index").alias("_row"))


def scan_master_ordered(spark: SparkSession, root: str, store: str | None = None, sites: int = 5) -> DataFrame:
    """The master table as it is now, with its stored-order columns."""
    store = store_of(spark, store)
    return version_rows(spark, root, store, read_version(spark, store), sites)


def ensure_columns(df: DataFrame, expected: list[str]) -> DataFrame:
    """``df`` unchanged when it holds every expected column; otherwise an error naming the absent ones."""
    absent = [c for c in expected if c not in df.columns]
    if absent:
        raise ValueError(f"table lacks expected columns: {', '.join(absent)}")
    return df
