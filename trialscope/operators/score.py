"""Urgency scoring of trials: four components, a weighted total and warnings.

Every score is a column expression over the trial row plus an explicit
``as_of`` clock, so scoring is one narrow projection: no shuffle, no Python
and no dependence on how rows are spread over partitions. The period is
parsed once (``period_bounds``) and reused by the warning, pressure and
timing expressions.

Components:

* ``A`` importance, 0-30, from status and the first phase marker found;
* ``B`` recruitment pressure, 5-25, from planned subjects per month;
* ``C`` recruitment difficulty, 5-25, from disease, sex and age range;
* ``D`` time sensitivity, 0-20, from progress, delay or imminent start.

Totals weigh the components by a named profile; the adjusted total loses
three percent per integrity warning, at most fifteen.
"""

from __future__ import annotations

import datetime as dt
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope import rules
from trialscope.functions import WS_CLASS, as_text, contains_any, round_exact_1, round_half_even_scaled, ustrip

# Default clock of the scoring jobs: the day the registry tables were cut.
DEFAULT_AS_OF = dt.datetime(2025, 9, 15)

# ``YYYY년 M월`` as written in periods, any white space around the parts.
PERIOD_MONTH = rf"([0-9]{{4}}){WS_CLASS}*년{WS_CLASS}*([0-9]{{1,2}}){WS_CLASS}*월"


def _ts(as_of: dt.datetime) -> Column:
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _status() -> Column:
    return ustrip(as_text("status"))


# ---------------------------------------------------------------- period


def period_columns(period: Column) -> dict[str, Column]:
    """First two ``YYYY년 M월`` matches as first-of-month dates and the months between."""
    text = as_text(period)
    years = F.regexp_extract_all(text, F.lit(PERIOD_MONTH), 1)
    months = F.regexp_extract_all(text, F.lit(PERIOD_MONTH), 2)
    ys, ye = F.get(years, 0).cast("int"), F.get(years, 1).cast("int")
    ms, me = F.get(months, 0).cast("int"), F.get(months, 1).cast("int")
    ok = (F.size(years) >= 2) & ms.between(1, 12) & me.between(1, 12)
    start = F.when(ok, F.make_date(ys, F.when(ok, ms).otherwise(1), F.lit(1)))
    end = F.when(ok, F.make_date(ye, F.when(ok, me).otherwise(1), F.lit(1)))
    span = F.when(ok, (ye - ys) * 12 + (me - ms)).otherwise(F.lit(-1)).cast("int")
    return {"period_start": start, "period_end": end, "period_months": span}


@cache
def _period_of_column(name: str) -> tuple[tuple[str, Column], ...]:
    return tuple(period_columns(F.col(name)).items())


def period_bounds(df: DataFrame) -> DataFrame:
    """Add ``period_start``, ``period_end`` (DATE) and ``period_months`` (INT, -1 if unparsed)."""
    return df.withColumns(dict(_period_of_column("period")))


# --------------------------------------------------------------- warnings


@cache
def warnings_expr(as_of: dt.datetime = DEFAULT_AS_OF) -> Column:
    """Ordered integrity warnings; needs the ``period_bounds`` columns."""
    now = _ts(as_of)
    start, end = F.col("period_start"), F.col("period_end")
    both = start.isNotNull() & end.isNotNull()
    status = _status()
    target = F.regexp_replace(as_text("target"), ",", "")
    disease = ustrip(as_text("disease"))
    # The disease is stripped, so splitting on white-space runs counts its words.
    single_word = F.size(F.split(disease, f"{WS_CLASS}+")) == 1
    codes = [
        F.when(~both | (end <= start), F.lit(rules.WARN_PERIOD)),
        F.when(both & (status == rules.RECRUITED) & (now < start.cast("timestamp_ntz")),
               F.lit(rules.WARN_RECRUITED_EARLY)),
        F.when(both & (status == rules.APPROVED) & (now >= start.cast("timestamp_ntz")),
               F.lit(rules.WARN_STUCK)),
        F.when(both & (status == rules.RECRUITING) & (now > end.cast("timestamp_ntz")),
               F.lit(rules.WARN_OVERDUE)),
        F.when(~target.rlike("[0-9]"), F.lit(rules.WARN_TARGET)),
        F.when((F.length(disease) < 6) | (disease == "") | single_word, F.lit(rules.WARN_DISEASE)),
    ]
    return F.array_compact(F.array(*codes))


def integrity_warnings(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Add ``warnings``: the list of integrity warnings in fixed order."""
    with_period = period_bounds(df) if "period_start" not in df.columns else df
    return with_period.withColumn("warnings", warnings_expr(as_of))


# -------------------------------------------------------------- components


@cache
def importance_expr() -> Column:
    """A: 15 recruiting, 10 approved; plus 15/10/5/3 for 3상/2상/1상/생동 (first found)."""
    status = _status()
    phase = as_text("phase")
    s_pts = F.lit(0)
    for word, pts in reversed(list(rules.STATUS_POINTS.items())):
        s_pts = F.when(status == word, pts).otherwise(s_pts)
    p_pts = F.lit(0)
    for marker, pts in reversed(rules.PHASE_POINTS):
        p_pts = F.when(phase.contains(marker), pts).otherwise(p_pts)
    return F.least(F.greatest(s_pts + p_pts, F.lit(0)), F.lit(rules.MAX_A)).cast("int")


@cache
def target_count_expr() -> Column:
    """The whole comma-free target as an integer, 0 unless it is sign and digits only."""
    t = ustrip(F.regexp_replace(as_text("target"), ",", ""))
    return F.when(t.rlike("^[+-]?[0-9]+$"), t.try_cast("double")).otherwise(F.lit(0.0))


@cache
def pressure_expr(target: str = "total") -> Column:
    """B: 5 + clamp(target / months, 0, 10) / 10 * 20, months 24 when unparsed or <= 0.

    ``target="total"`` reads the whole target text as the subject count, so
    ``300(40)`` counts 0, as the registry's scoring always has;
    ``target="domestic"`` uses the planned domestic enrolment instead (the
    number in parentheses), the reading the premium screen uses.
    """
    from trialscope.operators.screen import domestic_target_expr

    months = F.col("period_months")
    subjects = target_count_expr() if target == "total" else domestic_target_expr().cast("double")
    rate = subjects / F.when(months <= 0, F.lit(24.0)).otherwise(months.cast("double"))
    clamped = F.greatest(F.lit(0.0), F.least(F.lit(10.0), rate))
    return F.coalesce(F.rint(F.lit(5.0) + (clamped / F.lit(10.0)) * F.lit(20.0)), F.lit(5.0)).cast("int")


def _any(text: Column, words: list[str]) -> Column:
    return contains_any(text, words)


@cache
def difficulty_expr() -> Column:
    """C: disease base and bonus, +5 single sex, +5 narrow age span, capped at 25."""
    d = F.lower(as_text("disease"))
    neuro = _any(d, rules.NEURO_IMMUNE_WORDS)
    base = (F.when(_any(d, rules.SEVERE_DISEASE_WORDS), 15)
            .when(neuro, 10).otherwise(5))
    fih = as_text("phase").contains("1상") & _any(d, rules.FIRST_IN_HUMAN_WORDS)
    bonus = F.least(F.lit(5),
                    F.when(_any(d, rules.RARE_WORDS), 3).otherwise(0)
                    + F.when(neuro, 2).otherwise(0)
                    + F.when(fih, 5).otherwise(0))
    sex = as_text("sex")
    one_sex = sex.contains("남") != sex.contains("여")
    nums = F.regexp_extract_all(as_text("age"), F.lit("([0-9]+)"), 1)
    narrow = (F.size(nums) >= 2) & (
        (F.get(nums, 1).try_cast("decimal(38,0)") - F.get(nums, 0).try_cast("decimal(38,0)")) <= 30)
    total = (base + bonus + F.when(one_sex, 5).otherwise(0)
             + F.when(F.coalesce(narrow, F.lit(False)), 5).otherwise(0))
    return F.least(F.greatest(total, F.lit(0)), F.lit(rules.MAX_C)).cast("int")


@cache
def approved_date_expr() -> Column:
    """``approved_on`` read as ``YYYY-M-D`` once trimmed; NULL if it does not parse."""
    t = ustrip(as_text("approved_on"))
    ok = t.rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    return F.when(ok, F.try_to_date(t, "yyyy-M-d"))


def whole_months_between(earlier: Column, as_of: dt.datetime) -> Column:
    """Whole calendar months from a date to ``as_of`` (calendar arithmetic, not 31-day months)."""
    now = _ts(as_of)
    k = (F.lit(as_of.year) - F.year(earlier)) * 12 + (F.lit(as_of.month) - F.month(earlier))
    over = F.add_months(earlier, k).cast("timestamp_ntz") > now
    return k - F.when(over, 1).otherwise(0)


@cache
def timing_expr(as_of: dt.datetime = DEFAULT_AS_OF) -> Column:
    """D: progress of recruiting trials, delay or imminence of approved ones."""
    now = _ts(as_of)
    today = F.lit(as_of.date())
    midnight = as_of.time() == dt.time(0)
    start, end = F.col("period_start"), F.col("period_end")
    status = _status()
    elapsed = F.datediff(today, start).cast("double")
    total = F.greatest(F.lit(1), F.datediff(end, start)).cast("double")
    progress = elapsed / total
    recruiting = F.when(progress >= 0.5, 20).when(progress >= 0.25, 15).otherwise(10)
    approved = approved_date_expr()
    m = F.coalesce(F.when(approved.isNotNull(), whole_months_between(approved, as_of)), F.lit(0))
    delayed = F.when(m > 6, 15).when((m >= 3) & (m <= 6), 10).otherwise(5)
    days_to_start = F.datediff(start, today) - (0 if midnight else 1)
    imminent = F.when(days_to_start <= 30, 15).when(days_to_start <= 90, 10).otherwise(5)
    return (F.when(start.isNull() | end.isNull(), 5)
            .when(status == rules.RECRUITING, recruiting)
            .when((status == rules.APPROVED) & (now > start.cast("timestamp_ntz")), delayed)
            .when(status == rules.APPROVED, imminent)
            .otherwise(0)).cast("int")


def _with_period(df: DataFrame) -> DataFrame:
    return df if "period_start" in df.columns else period_bounds(df)


def score_importance(df: DataFrame) -> DataFrame:
    """Add importance score ``A``."""
    return df.withColumn("A", importance_expr())


def score_pressure(df: DataFrame) -> DataFrame:
    """Add pressure score ``B`` (and the period columns it needs)."""
    return _with_period(df).withColumn("B", pressure_expr())


def score_difficulty(df: DataFrame) -> DataFrame:
    """Add difficulty score ``C``."""
    return df.withColumn("C", difficulty_expr())


def score_timing(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Add timing score ``D`` (and the period columns it needs)."""
    return _with_period(df).withColumn("D", timing_expr(as_of))


# ------------------------------------------------------------------ totals


@cache
def mode_expr(mode: str) -> Column:
    """The weight profile used: ``auto`` picks late_stage for approved trials, else speed."""
    if mode == "auto":
        return F.when(_status() == rules.APPROVED, F.lit("late_stage")).otherwise(F.lit("speed"))
    return F.lit(mode)


def _weighted(weights: tuple[float, float, float, float]) -> Column:
    a = F.col("A").cast("double") / F.lit(float(rules.MAX_A))
    b = F.col("B").cast("double") / F.lit(float(rules.MAX_B))
    c = F.col("C").cast("double") / F.lit(float(rules.MAX_C))
    d = F.col("D").cast("double") / F.lit(float(rules.MAX_D))
    wa, wb, wc, wd = (F.lit(float(w)) for w in weights)
    raw = F.lit(100.0) * (wa * a + wb * b + wc * c + wd * d)
    return F.greatest(F.lit(0.0), F.least(F.lit(100.0), raw))


@cache
def total_for_mode_column(name: str = "mode") -> Column:
    """``total_expr`` over the profile named in column ``name`` (built once per name)."""
    return total_expr(F.col(name))


def total_expr(mode_col: Column) -> Column:
    """Weighted 0-100 total under the profile named by ``mode_col``, one decimal.

    An unknown profile name weighs like ``baseline``.
    """
    out = _weighted(rules.WEIGHTS["baseline"])
    for name, weights in rules.WEIGHTS.items():
        if name != "baseline":
            out = F.when(mode_col == name, _weighted(weights)).otherwise(out)
    return round_exact_1(out)


@cache
def attenuated_for_columns(total: str = "total_score", warnings: str = "warnings") -> Column:
    """``attenuated_expr`` over named columns (built once per pair of names)."""
    return attenuated_expr(F.col(total), F.col(warnings))


def attenuated_expr(total: Column, warnings: Column) -> Column:
    """Total lowered by 3% per warning, at most 15%, one decimal."""
    att = F.least(F.lit(0.15), F.lit(0.03) * F.size(warnings).cast("double"))
    return round_exact_1(total * (F.lit(1.0) - att))


def weighted_score(df: DataFrame, mode: str = "auto") -> DataFrame:
    """Add ``mode`` and ``total_score``; needs A-D."""
    return (df.withColumn("mode", mode_expr(mode))
            .withColumn("total_score", total_for_mode_column("mode")))


def attenuate_score(df: DataFrame) -> DataFrame:
    """Add ``total_score_adjusted``; needs ``total_score`` and ``warnings``."""
    return df.withColumn("total_score_adjusted",
                         attenuated_for_columns("total_score", "warnings"))


SCORE_COLUMNS = ["A", "B", "C", "D", "total_score", "total_score_adjusted", "warnings", "mode"]


def score_trials(df: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, mode: str = "auto",
                 adjust: bool = True, target: str = "total") -> DataFrame:
    """Append A-D, both totals, warnings and mode to every row.

    Recruited and ended trials score 0 throughout but keep warnings and mode.
    The period helper columns are dropped again; input columns are kept.
    ``target`` picks how the pressure score reads the target (see
    ``pressure_expr``).
    """
    closed = _status().isin(*rules.CLOSED_STATUSES)
    zero_i = F.lit(0).cast("int")
    base = period_bounds(df)
    parts = {
        "A": F.when(closed, zero_i).otherwise(importance_expr()),
        "B": F.when(closed, zero_i).otherwise(pressure_expr(target)),
        "C": F.when(closed, zero_i).otherwise(difficulty_expr()),
        "D": F.when(closed, zero_i).otherwise(timing_expr(as_of)),
        "warnings": warnings_expr(as_of),
        "mode": mode_expr(mode),
    }
    scored = base.withColumns(parts)
    total = F.when(closed, F.lit(0.0)).otherwise(total_for_mode_column("mode"))
    scored = scored.withColumn("total_score", total)
    adjusted = attenuated_for_columns("total_score", "warnings") if adjust else F.col("total_score")
    scored = scored.withColumn("total_score_adjusted",
                               F.when(closed, F.lit(0.0)).otherwise(adjusted))
    return scored.drop("period_start", "period_end", "period_months")


@cache
def custom_score_expr(profile: str = rules.DEFAULT_PROFILE) -> Column:
    """Unattenuated ranking score: sum of (X / max) * w * 100, rounded to one decimal half-even."""
    wa, wb, wc, wd = rules.RANKING_PROFILES[profile]
    parts = [
        F.col("A").cast("double") / F.lit(float(rules.MAX_A)) * F.lit(wa) * F.lit(100.0),
        F.col("B").cast("double") / F.lit(float(rules.MAX_B)) * F.lit(wb) * F.lit(100.0),
        F.col("C").cast("double") / F.lit(float(rules.MAX_C)) * F.lit(wc) * F.lit(100.0),
        F.col("D").cast("double") / F.lit(float(rules.MAX_D)) * F.lit(wd) * F.lit(100.0),
    ]
    return round_half_even_scaled(((parts[0] + parts[1]) + parts[2]) + parts[3], 1)


def reweight_scores(scored: DataFrame, profile: str = rules.DEFAULT_PROFILE) -> DataFrame:
    """Add ``total_score_custom`` under a ranking profile; unknown profiles add nothing."""
    if profile not in rules.RANKING_PROFILES:
        return scored
    return scored.withColumn("total_score_custom", custom_score_expr(profile))


def ranking_column(scored: DataFrame) -> str:
    """The score a shortlist ranks by: the custom one when present, else the adjusted total."""
    return "total_score_custom" if "total_score_custom" in scored.columns else "total_score_adjusted"


# -------------------------------------------------------------- categories


@cache
def category_expr(precedence: str = "last") -> Column:
    """Disease category by keyword; the last matching category wins (``first`` reverses)."""
    d = F.lower(as_text("disease"))
    cats = rules.DISEASE_CATEGORIES if precedence == "last" else list(reversed(rules.DISEASE_CATEGORIES))
    out = F.lit(rules.DEFAULT_CATEGORY)
    for name, words in cats:
        out = F.when(_any(d, [w.lower() for w in words]), F.lit(name)).otherwise(out)
    return out


def categorize_diseases(df: DataFrame, precedence: str = "last") -> DataFrame:
    """Add ``disease_category``."""
    return df.withColumn("disease_category", category_expr(precedence))


# ------------------------------------------------------------------ filters


@cache
def warning_count_expr(exact: bool = False) -> Column:
    """Warning count; by default an empty list counts as one, as a joined-and-split list does."""
    n = F.size(F.col("warnings"))
    return n if exact else F.greatest(n, F.lit(1))


def filter_by_warnings(scored: DataFrame, max_warnings: int = rules.MAX_WARNINGS,
                       exact: bool = False) -> DataFrame:
    """Keep rows whose warning count is within ``max_warnings``."""
    return scored.filter(warning_count_expr(exact) <= max_warnings)
