"""Lead-list screening over the master table.

Every screen is a column expression, so the whole funnel runs as one narrow
stage next to the Parquet scan: no shuffle, no Python, and Catalyst pushes the
status filter into the scan.
"""

from __future__ import annotations

import re
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope import rules
from trialscope.functions import as_text, contains_any, ustrip
from trialscope.schema import MASTER_COLUMNS


def _any_contains(text: Column, words: list[str]) -> Column:
    return contains_any(text, words)


def active_trials(df: DataFrame) -> DataFrame:
    """Rows whose status is exactly approved or recruiting (no trimming)."""
    if "status" not in df.columns:
        return df
    return df.filter(F.col("status").isin(*rules.ACTIVE_STATUSES))


@cache
def healthy_volunteer_expr() -> Column:
    """True for healthy-volunteer, bioequivalence or pharmacokinetic trials."""
    text = F.lower(F.concat(ustrip(as_text("title")), F.lit(" "), ustrip(as_text("disease"))))
    # Trimming cannot change whether a marker without outer spaces is contained.
    phase = F.upper(as_text("phase"))
    return (_any_contains(text, [w.lower() for w in rules.HEALTHY_KEYWORDS])
            | _any_contains(phase, rules.HEALTHY_PHASE_MARKERS))


@cache
def investigator_led_expr() -> Column:
    # Markers have no outer spaces, so containment in the raw text equals
    # containment in the trimmed text.
    """True for investigator- or hospital-led trials."""
    return (_any_contains(as_text("phase"), rules.INVESTIGATOR_MARKERS)
            | _any_contains(as_text("title"), rules.INVESTIGATOR_MARKERS)
            | _any_contains(as_text("sponsor"), rules.INSTITUTION_SPONSOR_WORDS))


PHASE2_PLUS_PATTERN = "(?i)(?:" + "|".join(re.escape(s) for s in rules.PHASE2_PLUS_SPELLINGS) + ")"


@cache
def phase2_plus_expr() -> Column:
    """True when the phase names phase 2 or later (blank is false)."""
    phase = ustrip(as_text("phase"))
    return (phase != "") & phase.rlike(PHASE2_PLUS_PATTERN)


@cache
def domestic_target_expr() -> Column:
    """Digits of the first parenthesised all-digit group of ``target``, else 0."""
    found = F.regexp_extract(as_text("target"), r"\(([0-9]+)\)", 1)
    return F.coalesce(F.when(found != "", found.try_cast("bigint")), F.lit(0).cast("bigint"))


def _month_parts(c: str) -> tuple[Column, Column, Column]:
    parts = F.split(as_text(c), "-")
    y = ustrip(F.get(parts, 0))
    m = ustrip(F.get(parts, 1))
    ok = y.rlike(r"^[+-]?[0-9]+$") & m.rlike(r"^[+-]?[0-9]+$")
    return F.coalesce(ok, F.lit(False)), y.try_cast("int"), m.try_cast("int")


@cache
def duration_months_expr() -> Column:
    """max(0, 12*dyear + dmonth) of start and end months; 0 unless both parse."""
    ok_s, ys, ms = _month_parts("start_month")
    ok_e, ye, me = _month_parts("end_month")
    months = (ye - ys) * 12 + (me - ms)
    return F.when(ok_s & ok_e, F.greatest(F.lit(0), months)).otherwise(F.lit(0)).cast("int")


def flag_healthy_volunteer(df: DataFrame) -> DataFrame:
    """Add ``healthy_volunteer``."""
    return df.withColumn("healthy_volunteer", healthy_volunteer_expr())


def flag_investigator_led(df: DataFrame) -> DataFrame:
    """Add ``investigator_led``."""
    return df.withColumn("investigator_led", investigator_led_expr())


def flag_phase2_plus(df: DataFrame) -> DataFrame:
    """Add ``phase2_plus``."""
    return df.withColumn("phase2_plus", phase2_plus_expr())


def domestic_enrollment(df: DataFrame) -> DataFrame:
    """Add ``domestic_target``."""
    return df.withColumn("domestic_target", domestic_target_expr())


def study_duration(df: DataFrame) -> DataFrame:
    """Add ``duration_months``."""
    return df.withColumn("duration_months", duration_months_expr())


@cache
def premium_condition(min_domestic: int = rules.MIN_DOMESTIC,
                      min_months: int = rules.MIN_MONTHS) -> Column:
    """All five premium screens as one predicate over derived columns."""
    return (~healthy_volunteer_expr() & ~investigator_led_expr() & phase2_plus_expr()
            & (domestic_target_expr() >= min_domestic)
            & (duration_months_expr() >= min_months))


def premium_trials(active: DataFrame, min_domestic: int = rules.MIN_DOMESTIC,
                   min_months: int = rules.MIN_MONTHS) -> DataFrame:
    """Active company-sponsored phase 2+ patient trials with enough subjects and time.

    Keeps the master columns and adds ``domestic_target`` and
    ``duration_months``. Expects active rows (see ``active_trials``).
    """
    return (active.filter(premium_condition(min_domestic, min_months))
            .withColumns({"domestic_target": domestic_target_expr(),
                          "duration_months": duration_months_expr()}))


def status_views(active: DataFrame) -> DataFrame:
    """Recruiting and approved lists over all active rows, labelled by ``view``."""
    view = (F.when(F.col("status") == rules.RECRUITING, F.lit("recruiting"))
            .when(F.col("status") == rules.APPROVED, F.lit("approved")))
    cols = [c for c in MASTER_COLUMNS if c in active.columns]
    return active.select(view.alias("view"), *cols).filter(F.col("view").isNotNull())


def premium_funnel(master: DataFrame, min_domestic: int = rules.MIN_DOMESTIC,
                   min_months: int = rules.MIN_MONTHS) -> DataFrame:
    """Survivors of each premium screen in turn, as one aggregate over the master."""
    active = F.col("status").isin(*rules.ACTIVE_STATUSES)
    s1 = active & ~healthy_volunteer_expr()
    s2 = s1 & ~investigator_led_expr()
    s3 = s2 & phase2_plus_expr()
    s4 = s3 & (domestic_target_expr() >= min_domestic)
    s5 = s4 & (duration_months_expr() >= min_months)
    agg = master.agg(
        F.count_if(F.coalesce(active, F.lit(False))).alias("active"),
        F.count_if(F.coalesce(F.col("status") == rules.RECRUITING, F.lit(False))).alias("recruiting"),
        F.count_if(F.coalesce(F.col("status") == rules.APPROVED, F.lit(False))).alias("approved"),
        F.count_if(F.coalesce(s1, F.lit(False))).alias("after_healthy"),
        F.count_if(F.coalesce(s2, F.lit(False))).alias("after_investigator"),
        F.count_if(F.coalesce(s3, F.lit(False))).alias("after_phase"),
        F.count_if(F.coalesce(s4, F.lit(False))).alias("after_domestic"),
        F.count_if(F.coalesce(s5, F.lit(False))).alias("after_duration"),
    )
    return agg.withColumn(
        "premium_ratio",
        F.when(F.col("active") == 0, F.lit(0.0))
        .otherwise(F.col("after_duration").cast("double") / F.col("active").cast("double")))


def invalid_contact_status(contacts: DataFrame) -> DataFrame:
    """Hand-entered statuses outside the allowed list; empty cells are not invalid."""
    cs = F.col("contact_status")
    return contacts.filter(cs.isNotNull() & (cs != "") & ~cs.isin(*rules.CONTACT_STATUSES))
