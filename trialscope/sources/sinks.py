"""Writers: header CSV exports, JSON reports and versioned table folders.

Tables that jobs rewrite (the master, the lead views) are never overwritten
in place, since a path being read must not be replaced under its readers;
each run writes a new version folder and the previous version stays intact
as the backup.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"


def export_csv(df: DataFrame, path: str, bom: bool = False, mode: str = "errorifexists") -> None:
    """Header CSV: quotes only where needed, doubled inner quotes, spaces kept, NULL as empty.

    With ``bom`` every part file starts with a UTF-8 byte-order mark (it is
    written as part of the first header, which is how spreadsheet tools
    detect UTF-8). Row order is the DataFrame's order: sort before calling.
    """
    out = df
    if bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    (out.write.mode(mode)
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("nullValue", "").option("emptyValue", "").option("encoding", "UTF-8")
     .csv(path))


def export_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON lines with Unicode kept as is (no \\u escapes)."""
    df.write.mode(mode).json(path)


def new_version(root: str, name: str) -> str:
    """A fresh version folder for a rewritten table: time-ordered, never reused."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{root.rstrip('/')}/{name}/v={stamp}-{uuid.uuid4().hex[:8]}"


def snapshot_table(df: DataFrame, root: str, name: str) -> str:
    """Write ``df`` as a new version of table ``name`` and return its path."""
    path = new_version(root, name)
    df.write.mode("errorifexists").parquet(path)
    return path


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a table folder (created if absent)."""
    df.write.mode("append").parquet(path)


def count_rows(df: DataFrame) -> int:
    """Row count of a frame, as one aggregated number."""
    return int(df.agg(F.count(F.lit(1))).collect()[0][0])


def path_exists(spark, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds ``path``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_or_empty(spark, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when nothing was written."""
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], schema)
