"""Profiling of a table against the layout its readers expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialscope.functions import is_blank


def profile_table(df: DataFrame, expected: list[str]) -> DataFrame:
    """One row: rows, columns, rows with any non-blank cell, blank cells, expected columns absent.

    Blank is NULL or empty once Unicode white space is trimmed. The blank
    count per row is a sum of column flags, so the whole profile is one
    aggregation with a partial step per task.
    """
    blanks = [F.when(is_blank(F.col(c).cast("string")), 1).otherwise(0) for c in df.columns]
    per_row = sum(blanks[1:], blanks[0]) if blanks else F.lit(0)
    missing = [c for c in expected if c not in df.columns]
    width = len(df.columns)
    return (df.select(per_row.alias("_blank"))
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.count_if(F.col("_blank") < width).alias("filled_rows"),
                 F.coalesce(F.sum("_blank"), F.lit(0)).cast("bigint").alias("blank_cells"))
            .select("row_count", F.lit(width).cast("int").alias("column_count"),
                    "filled_rows", "blank_cells",
                    F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns")))
