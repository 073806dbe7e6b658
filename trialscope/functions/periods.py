"""Parsing of free-text months and periods into ``YYYY-MM`` / ``YYYY`` text.

The registry writes periods as ``2025년 01월 ~ 2026년 06월``, ``2024.03.15 -
2025.06.30``, ``2024/03`` and many other ways. A piece maps by the first rule
that fits:

1. a full date ``YYYY-M-D`` (separator ``-``, ``.`` or ``/``, used twice) that
   is a real calendar day, giving ``YYYY-MM``;
2. a year and month ``YYYY-M`` with a month of 1 to 12;
3. anywhere in the text, ``YYYY년 M월`` (month not checked);
4. anywhere, ``YYYY년``;
5. the digits alone: six or more give the first four and the next two, exactly
   four give the year;
6. otherwise NULL.

A period is split on every ``~``, ``-`` or ``–`` before parsing, so an ISO
range such as ``2024-03 ~ 2025-06`` yields ``2024`` and NULL: the split sees
the hyphen inside the first month. That is the registry's long-standing
reading and downstream screens depend on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope.functions.text import WS_CLASS, ustrip

_MONTH = r"(1[0-2]|0[1-9]|[1-9])"
_DAY = r"(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])"
FULL_DATE = rf"^([0-9]{{4}})([-./]){_MONTH}\2{_DAY}$"
YEAR_MONTH = rf"^([0-9]{{4}})[-./]{_MONTH}$"
KOREAN_YEAR_MONTH = rf"([0-9]{{4}}){WS_CLASS}*년{WS_CLASS}*([0-9]{{1,2}}){WS_CLASS}*월"
KOREAN_YEAR = rf"([0-9]{{4}}){WS_CLASS}*년"
PERIOD_SEPARATOR = rf"{WS_CLASS}*[~\-–]{WS_CLASS}*"
# Range separators that never occur inside a month: a tilde or en dash, or a
# hyphen with white space on both sides.
RANGE_SEPARATOR = rf"{WS_CLASS}*[~–]{WS_CLASS}*|{WS_CLASS}+-{WS_CLASS}+"


def month_text(piece: Column) -> Column:
    """One period piece as ``YYYY-MM``, ``YYYY`` or NULL (see module rules)."""
    s = ustrip(piece)
    fy = F.regexp_extract(s, FULL_DATE, 1)
    fm = F.lpad(F.regexp_extract(s, FULL_DATE, 3), 2, "0")
    fd = F.lpad(F.regexp_replace(F.regexp_extract(s, FULL_DATE, 4), " ", ""), 2, "0")
    full_ok = (fy != "") & F.try_to_date(F.concat_ws("-", fy, fm, fd), "yyyy-MM-dd").isNotNull()
    ymy = F.regexp_extract(s, YEAR_MONTH, 1)
    ymm = F.lpad(F.regexp_extract(s, YEAR_MONTH, 2), 2, "0")
    ky = F.regexp_extract(s, KOREAN_YEAR_MONTH, 1)
    km = F.lpad(F.regexp_extract(s, KOREAN_YEAR_MONTH, 2), 2, "0")
    kyo = F.regexp_extract(s, KOREAN_YEAR, 1)
    digits = F.regexp_replace(s, "[^0-9]", "")
    return (
        F.when(s.isNull() | (s == ""), F.lit(None).cast("string"))
        .when(full_ok, F.concat_ws("-", fy, fm))
        .when(ymy != "", F.concat_ws("-", ymy, ymm))
        .when(ky != "", F.concat_ws("-", ky, km))
        .when(kyo != "", kyo)
        .when(F.length(digits) >= 6, F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2)))
        .when(F.length(digits) == 4, digits)
    )


def period_pieces(period: Column) -> Column:
    """The trimmed period split on every range separator."""
    return F.split(ustrip(period), PERIOD_SEPARATOR)


def start_month(period: Column) -> Column:
    """Start month of a period column (first piece), NULL when blank."""
    s = ustrip(period)
    return F.when(s.isNull() | (s == ""), F.lit(None).cast("string")).otherwise(
        month_text(F.get(period_pieces(period), 0)))


def end_month(period: Column) -> Column:
    """End month of a period column (second piece), NULL when absent."""
    s = ustrip(period)
    pieces = period_pieces(period)
    return F.when(s.isNull() | (s == "") | (F.size(pieces) < 2), F.lit(None).cast("string")).otherwise(
        month_text(F.get(pieces, 1)))


def with_months(df: DataFrame, period: str = "period", start: str = "start_month",
                end: str = "end_month", iso_ranges: bool = False) -> DataFrame:
    """Add start and end month columns parsed from ``period``.

    The period is split once into a helper column of its first two pieces,
    and both months are parsed from that column in a second projection, so
    the split is not repeated for every rule that inspects a piece.

    By default every hyphen splits, so ``2024-03 ~ 2025-06`` gives ``2024``
    and NULL (the long-standing reading). ``iso_ranges`` splits only on
    separators that cannot sit inside a month, giving ``2024-03`` and
    ``2025-06``.
    """
    s = ustrip(F.col(period))
    blank = s.isNull() | (s == "")
    sep = RANGE_SEPARATOR if iso_ranges else PERIOD_SEPARATOR
    pieces = F.when(~blank, F.slice(F.split(s, sep), 1, 2))
    staged = df.withColumn("_pieces", pieces)
    none = F.lit(None).cast("string")
    return staged.withColumns({
        start: F.when(F.col("_pieces").isNull(), none).otherwise(month_text(F.get(F.col("_pieces"), 0))),
        end: F.when(F.col("_pieces").isNull() | (F.size("_pieces") < 2), none)
        .otherwise(month_text(F.get(F.col("_pieces"), 1))),
    }).drop("_pieces")
