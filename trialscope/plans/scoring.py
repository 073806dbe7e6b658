"""Scoring and shortlist jobs over the master table.

Each job takes a session and the folder holding the registry tables and
returns its result as a DataFrame. The clock is fixed per call (``as_of``),
so a rerun on the same tables gives the same scores.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope import rules
from trialscope.functions import WS_CLASS
from trialscope.functions.sqltext import any_contains, text, utrim
from trialscope.operators import score as S
from trialscope.operators import shortlist as SL
from trialscope.session import checkpointable, new_work_dir
from trialscope.sources.sinks import export_csv, export_json
from trialscope.sources.tables import scan_master

AS_OF = S.DEFAULT_AS_OF
SHORTLIST_COLUMNS = ["rank", "sn", "disease_category", "total_score_custom", "total_score_adjusted",
                     "A", "B", "C", "D", "warnings"]


def _master(spark: SparkSession, root: str) -> DataFrame:
    return scan_master(spark, root)


def period_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First-of-month start and end dates of each master trial's period and the months between."""
    return S.period_bounds(_master(spark, root)).select("sn", "period_start", "period_end", "period_months")


def integrity_warnings(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Each master trial's data-consistency warnings in fixed order."""
    return S.integrity_warnings(_master(spark, root), as_of).select("sn", "warnings")


def score_importance(spark: SparkSession, root: str) -> DataFrame:
    """Importance score A of each master trial."""
    return S.score_importance(_master(spark, root)).select("sn", "A")


def score_pressure(spark: SparkSession, root: str) -> DataFrame:
    """Recruitment pressure score B of each master trial."""
    return S.score_pressure(_master(spark, root)).select("sn", "B")


def score_difficulty(spark: SparkSession, root: str) -> DataFrame:
    """Recruitment difficulty score C of each master trial."""
    return S.score_difficulty(_master(spark, root)).select("sn", "C")


def score_timing(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Time sensitivity score D of each master trial."""
    return S.score_timing(_master(spark, root), as_of).select("sn", "D")


def _components(spark: SparkSession, root: str, as_of: dt.datetime) -> DataFrame:
    m = S.period_bounds(_master(spark, root))
    return m.withColumns({"A": S.importance_expr(), "B": S.pressure_expr(),
                          "C": S.difficulty_expr(), "D": S.timing_expr(as_of)})


def weighted_score(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                   mode: str = "auto") -> DataFrame:
    """Weighted 0-100 total of the raw components (closed trials not zeroed)."""
    return S.weighted_score(_components(spark, root, as_of), mode).select("sn", "mode", "total_score")


def attenuate_score(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Weighted total and its warning-attenuated value."""
    comp = _components(spark, root, as_of).withColumn("warnings", S.warnings_expr(as_of))
    return S.attenuate_score(S.weighted_score(comp, "auto")).select("sn", "total_score", "total_score_adjusted")


def score_trials(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    """Components, totals, warnings and mode of every master trial; closed trials score 0."""
    return S.score_trials(_master(spark, root), as_of).select("sn", *S.SCORE_COLUMNS)


def reweight_scores(spark: SparkSession, root: str, as_of: dt.datetime = AS_OF,
                    profile: str = rules.DEFAULT_PROFILE) -> DataFrame:
    """The unattenuated custom ranking score under a named profile."""
    return S.reweight_scores(S.score_trials(_master(spark, root), as_of), profile).select(
        "sn", "total_score_custom")


def categorize_diseases(spark: SparkSession, root: str) -> DataFrame:
    """Disease category of each master trial; the last matching category wins."""
    return S.categorize_diseases(_master(spark, root)).select("sn", "disease_category")


def filter_by_warnings(spark: SparkSession, root: str, max_warnings: int = rules.MAX_WARNINGS) -> DataFrame:
    """Scored trials whose warning count is within the threshold."""
    return S.filter_by_warnings(S.score_trials(_master(spark, root), AS_OF), max_warnings).select(
        "sn", *S.SCORE_COLUMNS)


def score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Mean, median, minimum and maximum of the attenuated score over all trials."""
    return SL.score_summary(S.score_trials(_master(spark, root), AS_OF), "total_score_adjusted")


# ------------------------------------------------------------- shortlist


def _candidates(spark: SparkSession, root: str) -> DataFrame:
    return SL.candidates(_master(spark, root), AS_OF)


def category_quotas(spark: SparkSession, root: str, n: int = rules.SHORTLIST_N) -> DataFrame:
    """Shortlist slots per disease category by bounded proportional shares."""
    return SL.category_quotas(_candidates(spark, root), n)


def top_per_category(spark: SparkSession, root: str, n: int = rules.SHORTLIST_N) -> DataFrame:
    """The best candidates of each category up to its slots."""
    return SL.top_per_category(_candidates(spark, root), n).select(
        "sn", "disease_category", F.col("category_rank").cast("int"), "total_score_custom")


def top_up_selection(spark: SparkSession, root: str, n: int = rules.SHORTLIST_N) -> DataFrame:
    """Quota picks plus the best remaining candidates for any open slots."""
    return SL.top_up_selection(_candidates(spark, root), n).select(
        "sn", "disease_category", "total_score_custom", "source")


def diversified_top_n(spark: SparkSession, root: str, n: int = rules.SHORTLIST_N) -> DataFrame:
    """The final balanced shortlist of the ``n`` most urgent active trials, ranked."""
    return SL.diversified_top_n(_candidates(spark, root), n).select(
        F.col("rank").cast("int").alias("rank"), *SHORTLIST_COLUMNS[1:])


def category_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Shortlist candidates per disease category with their share in percent."""
    return SL.value_distribution(_candidates(spark, root), "disease_category", percent=True)


def category_score_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per disease category: candidates and their adjusted and custom score levels."""
    return (_candidates(spark, root).groupBy("disease_category")
            .agg(F.count(F.lit(1)).alias("trials"),
                 F.avg("total_score_adjusted").alias("mean_adjusted"),
                 F.max("total_score_adjusted").alias("max_adjusted"),
                 F.avg("total_score_custom").alias("mean_custom")))


def selection_report(spark: SparkSession, root: str, n: int = rules.SHORTLIST_N) -> DataFrame:
    """One-row report on the shortlist.

    The candidates are written once and the shortlist (at most ``n`` rows) is
    checkpointed, so the report's several aggregates read them instead of
    scoring and ranking again.
    """
    master = _master(spark, root)
    cands = _stored_candidates(spark, master, new_work_dir(spark, "selection_report"))
    short = checkpointable(SL.diversified_top_n(cands, n)).checkpoint(eager=True)
    return SL.selection_report(master, cands, short, n)


def urgency_shortlist(spark: SparkSession, root: str, n: int = rules.SHORTLIST_N,
                      out_dir: str | None = None, work: str | None = None) -> DataFrame:
    """Score every trial, publish the balanced shortlist as CSV and its report as JSON.

    The candidates (their few ranked columns) and the shortlist are each
    written once as a table; the CSV (byte-order mark, warnings joined by ";")
    and the selection report (JSON with Unicode kept) are made from those, so
    the scoring and ranking run once. Rows that load jobs have added to the
    lasting master in ``work`` take part. Returns the shortlist rows.
    """
    out = out_dir or new_work_dir(spark, "urgency_shortlist")
    master = scan_master(spark, root, work)
    cands = _stored_candidates(spark, master, out)
    ranked = SL.diversified_top_n(cands, n).select(
        F.col("rank").cast("int").alias("rank"), *SHORTLIST_COLUMNS[1:], "status")
    short = spark.read.parquet(_store(ranked, f"{out}/shortlist"))
    csv_rows = (short.orderBy("rank").select(*SHORTLIST_COLUMNS)
                .withColumn("warnings", F.array_join("warnings", ";")))
    export_csv(csv_rows.coalesce(1), f"{out}/shortlist_csv", bom=True)
    report = SL.selection_report(master, cands, short, n)
    export_json(report.coalesce(1), f"{out}/report_json")
    return short.select(*SHORTLIST_COLUMNS)


def _stored_candidates(spark: SparkSession, master: DataFrame, out: str) -> DataFrame:
    """The shortlist's candidates, scored once and written with only the columns that rank and describe them."""
    narrow = SL.candidates(master, AS_OF).select(*SHORTLIST_COLUMNS[1:], "status")
    return spark.read.parquet(_store(narrow, f"{out}/candidates"))


def _store(df: DataFrame, path: str) -> str:
    df.write.mode("errorifexists").parquet(path)
    return path


# ------------------------------------------------------------ reference SQL


def _wsum(w: tuple[float, float, float, float]) -> str:
    a, b, c, d = (f"{x!r}::DOUBLE" for x in w)
    return (f"(100.0::DOUBLE * ({a} * (A::DOUBLE / 30::DOUBLE) + {b} * (B::DOUBLE / 25::DOUBLE) + "
            f"{c} * (C::DOUBLE / 25::DOUBLE) + {d} * (D::DOUBLE / 20::DOUBLE)))")


def _total(mode: str) -> str:
    cases = " ".join(f"WHEN {mode} = '{name}' THEN {_wsum(w)}" for name, w in rules.WEIGHTS.items())
    raw = f"(CASE {cases} ELSE {_wsum(rules.WEIGHTS['baseline'])} END)"
    return f"printf('%.1f', greatest(0.0::DOUBLE, least(100.0::DOUBLE, {raw})))::DOUBLE"


def _custom(profile: str = rules.DEFAULT_PROFILE) -> str:
    a, b, c, d = (f"{x!r}::DOUBLE" for x in rules.RANKING_PROFILES[profile])
    s = (f"(((A::DOUBLE / 30::DOUBLE * {a} * 100::DOUBLE + B::DOUBLE / 25::DOUBLE * {b} * 100::DOUBLE) + "
         f"C::DOUBLE / 25::DOUBLE * {c} * 100::DOUBLE) + D::DOUBLE / 20::DOUBLE * {d} * 100::DOUBLE)")
    return f"(round_even({s} * 10::DOUBLE, 0) / 10::DOUBLE)"


def _words(expr: str, words: list[str]) -> str:
    return any_contains(expr, words)


_PERIOD_RE = S.PERIOD_MONTH
_ST = utrim(text("status"))
_D = f"lower({text('disease')})"
_PARSED = (
    "SELECT *, "
    f"regexp_extract_all({text('period')}, '{_PERIOD_RE}', 1) AS _ys, "
    f"regexp_extract_all({text('period')}, '{_PERIOD_RE}', 2) AS _ms FROM trial_master")
_BOUNDS = (
    "SELECT *, (len(_ys) >= 2 AND _ms[1]::INTEGER BETWEEN 1 AND 12 AND _ms[2]::INTEGER BETWEEN 1 AND 12) AS _ok "
    f"FROM ({_PARSED})")
_PERIOD = (
    "SELECT *, CASE WHEN _ok THEN make_date(_ys[1]::INTEGER, _ms[1]::INTEGER, 1) END AS period_start, "
    "CASE WHEN _ok THEN make_date(_ys[2]::INTEGER, _ms[2]::INTEGER, 1) END AS period_end, "
    "(CASE WHEN _ok THEN 12 * (_ys[2]::INTEGER - _ys[1]::INTEGER) + (_ms[2]::INTEGER - _ms[1]::INTEGER) "
    f"ELSE -1 END)::INTEGER AS period_months FROM ({_BOUNDS})")
_TGT = utrim(f"replace({text('target')}, ',', '')")
_AGE = f"regexp_extract_all({text('age')}, '[0-9]+')"
_AP = utrim(text("approved_on"))
_APD = (f"(CASE WHEN regexp_full_match({_AP}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') THEN "
        f"TRY(make_date(string_split({_AP}, '-')[1]::BIGINT, string_split({_AP}, '-')[2]::BIGINT, "
        f"string_split({_AP}, '-')[3]::BIGINT)) END)")
_K = "(12 * (2025 - year(_apd)) + (9 - month(_apd)))"
_MONTHS = f"(CASE WHEN _apd IS NULL THEN 0 ELSE {_K} - (CASE WHEN _apd + to_months({_K}) > TIMESTAMP '2025-09-15' THEN 1 ELSE 0 END) END)"
_COMPONENTS = (
    "SELECT *, "
    f"(CASE {_ST} WHEN '모집중' THEN 15 WHEN '승인완료' THEN 10 ELSE 0 END + CASE "
    + " ".join(f"WHEN contains({text('phase')}, '{m}') THEN {p}" for m, p in rules.PHASE_POINTS)
    + " ELSE 0 END)::INTEGER AS A, "
    f"round_even(5::DOUBLE + (greatest(0::DOUBLE, least(10::DOUBLE, (CASE WHEN regexp_full_match({_TGT}, "
    f"'[+-]?[0-9]+') THEN {_TGT}::DOUBLE ELSE 0::DOUBLE END) / (CASE WHEN period_months <= 0 THEN 24::DOUBLE "
    "ELSE period_months::DOUBLE END))) / 10::DOUBLE) * 20::DOUBLE, 0)::INTEGER AS B, "
    f"least(25, (CASE WHEN {_words(_D, rules.SEVERE_DISEASE_WORDS)} THEN 15 WHEN "
    f"{_words(_D, rules.NEURO_IMMUNE_WORDS)} THEN 10 ELSE 5 END) + least(5, (CASE WHEN "
    f"{_words(_D, rules.RARE_WORDS)} THEN 3 ELSE 0 END) + (CASE WHEN {_words(_D, rules.NEURO_IMMUNE_WORDS)} "
    f"THEN 2 ELSE 0 END) + (CASE WHEN contains({text('phase')}, '1상') AND "
    f"{_words(_D, rules.FIRST_IN_HUMAN_WORDS)} THEN 5 ELSE 0 END)) + (CASE WHEN contains({text('sex')}, '남') "
    f"<> contains({text('sex')}, '여') THEN 5 ELSE 0 END) + (CASE WHEN len({_AGE}) >= 2 AND "
    f"{_AGE}[2]::DECIMAL(38,0) - {_AGE}[1]::DECIMAL(38,0) <= 30 THEN 5 ELSE 0 END))::INTEGER AS C, "
    f"(CASE WHEN period_start IS NULL OR period_end IS NULL THEN 5 "
    f"WHEN {_ST} = '모집중' THEN (CASE WHEN date_diff('day', period_start, DATE '2025-09-15')::DOUBLE / "
    "greatest(1, date_diff('day', period_start, period_end))::DOUBLE >= 0.5 THEN 20 WHEN "
    "date_diff('day', period_start, DATE '2025-09-15')::DOUBLE / greatest(1, date_diff('day', period_start, "
    "period_end))::DOUBLE >= 0.25 THEN 15 ELSE 10 END) "
    f"WHEN {_ST} = '승인완료' AND TIMESTAMP '2025-09-15' > period_start THEN (CASE WHEN {_MONTHS} > 6 THEN 15 "
    f"WHEN {_MONTHS} >= 3 THEN 10 ELSE 5 END) "
    f"WHEN {_ST} = '승인완료' THEN (CASE WHEN date_diff('day', DATE '2025-09-15', period_start) <= 30 THEN 15 "
    "WHEN date_diff('day', DATE '2025-09-15', period_start) <= 90 THEN 10 ELSE 5 END) ELSE 0 END)::INTEGER AS D, "
    f"list_filter([CASE WHEN period_start IS NULL OR period_end IS NULL OR period_end <= period_start THEN "
    "'PERIOD_INVALID' END, "
    f"CASE WHEN period_start IS NOT NULL AND period_end IS NOT NULL AND {_ST} = '모집완료' AND "
    "TIMESTAMP '2025-09-15' < period_start THEN 'IMPOSSIBLE_STATUS_RECRUITED_BEFORE_START' END, "
    f"CASE WHEN period_start IS NOT NULL AND period_end IS NOT NULL AND {_ST} = '승인완료' AND "
    "TIMESTAMP '2025-09-15' >= period_start THEN 'STATUS_STUCK_POST_START' END, "
    f"CASE WHEN period_start IS NOT NULL AND period_end IS NOT NULL AND {_ST} = '모집중' AND "
    "TIMESTAMP '2025-09-15' > period_end THEN 'RECRUITMENT_OVERDUE_AFTER_END' END, "
    f"CASE WHEN NOT regexp_matches(replace({text('target')}, ',', ''), '[0-9]') THEN "
    "'TARGET_MISSING_OR_NONNUMERIC' END, "
    f"CASE WHEN length({utrim(text('disease'))}) < 6 OR len(string_split_regex({utrim(text('disease'))}, "
    f"'{WS_CLASS}+')) = 1 THEN 'DISEASE_GENERIC_INFO' END], lambda x: x IS NOT NULL) AS warnings, "
    f"CASE WHEN {_ST} = '승인완료' THEN 'late_stage' ELSE 'speed' END AS mode "
    f"FROM (SELECT *, {_APD} AS _apd FROM ({_PERIOD}))")
_TOTALS = f"SELECT *, {_total('mode')} AS _total FROM ({_COMPONENTS})"
_ADJ = ("printf('%.1f', _total * (1.0::DOUBLE - least(0.15::DOUBLE, 0.03::DOUBLE * len(warnings)::DOUBLE)))"
        "::DOUBLE")
_CLOSED = f"{_ST} IN ('모집완료', '종료')"
_SCORED = (
    f"SELECT *, CASE WHEN {_CLOSED} THEN 0 ELSE A END AS sA, CASE WHEN {_CLOSED} THEN 0 ELSE B END AS sB, "
    f"CASE WHEN {_CLOSED} THEN 0 ELSE C END AS sC, CASE WHEN {_CLOSED} THEN 0 ELSE D END AS sD, "
    f"CASE WHEN {_CLOSED} THEN 0.0::DOUBLE ELSE _total END AS total_score, "
    f"CASE WHEN {_CLOSED} THEN 0.0::DOUBLE ELSE {_ADJ} END AS total_score_adjusted FROM ({_TOTALS})")
_SCORES = ("SELECT sn, status, disease, sA::INTEGER AS A, sB::INTEGER AS B, sC::INTEGER AS C, sD::INTEGER AS D, "
           f"total_score, total_score_adjusted, warnings, mode FROM ({_SCORED})")
_CATEGORY = "CASE " + " ".join(
    f"WHEN {_words(_D, [w.lower() for w in words])} THEN '{name}'"
    for name, words in reversed(rules.DISEASE_CATEGORIES)) + f" ELSE '{rules.DEFAULT_CATEGORY}' END"
_CANDIDATES = (f"SELECT {utrim('sn')} AS sn, A, B, C, D, total_score_adjusted, warnings, status, "
               f"{_custom()} AS total_score_custom, {_CATEGORY} AS disease_category FROM ({_SCORES}) "
               "WHERE status IN ('승인완료', '모집중') AND greatest(len(warnings), 1) <= 15")

PERIOD_BOUNDS_SQL = f"SELECT sn, period_start, period_end, period_months FROM ({_PERIOD})"
INTEGRITY_WARNINGS_SQL = f"SELECT sn, warnings FROM ({_COMPONENTS})"
SCORE_IMPORTANCE_SQL = f"SELECT sn, A FROM ({_COMPONENTS})"
SCORE_PRESSURE_SQL = f"SELECT sn, B FROM ({_COMPONENTS})"
SCORE_DIFFICULTY_SQL = f"SELECT sn, C FROM ({_COMPONENTS})"
SCORE_TIMING_SQL = f"SELECT sn, D FROM ({_COMPONENTS})"
WEIGHTED_SCORE_SQL = f"SELECT sn, mode, _total AS total_score FROM ({_TOTALS})"
ATTENUATE_SCORE_SQL = f"SELECT sn, _total AS total_score, {_ADJ} AS total_score_adjusted FROM ({_TOTALS})"
SCORE_TRIALS_SQL = ("SELECT sn, A, B, C, D, total_score, total_score_adjusted, warnings, mode "
                    f"FROM ({_SCORES})")
FILTER_BY_WARNINGS_SQL = f"{SCORE_TRIALS_SQL} WHERE greatest(len(warnings), 1) <= 15"
REWEIGHT_SCORES_SQL = f"SELECT sn, {_custom()} AS total_score_custom FROM ({_SCORES})"
CATEGORIZE_DISEASES_SQL = f"SELECT sn, {_CATEGORY} AS disease_category FROM trial_master"
SCORE_SUMMARY_SQL = ("SELECT avg(total_score_adjusted) AS mean, median(total_score_adjusted) AS median, "
                     f"min(total_score_adjusted) AS min, max(total_score_adjusted) AS max FROM ({_SCORES})")
CATEGORY_DISTRIBUTION_SQL = (
    "SELECT disease_category, count(*) AS trials, printf('%.1f', 100.0::DOUBLE * count(*)::DOUBLE / "
    f"(sum(count(*)) OVER ())::DOUBLE)::DOUBLE AS percent FROM ({_CANDIDATES}) GROUP BY disease_category")
CATEGORY_SCORE_SUMMARY_SQL = (
    "SELECT disease_category, count(*) AS trials, avg(total_score_adjusted) AS mean_adjusted, "
    "max(total_score_adjusted) AS max_adjusted, avg(total_score_custom) AS mean_custom "
    f"FROM ({_CANDIDATES}) GROUP BY disease_category")
_N = rules.SHORTLIST_N
_LO, _HI = max(1, _N // 20), _N // 2
_RAW = f"floor({_N}::DOUBLE * (candidates::DOUBLE / total::DOUBLE))"
_EARLIER = "OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
_QUOTAS = (
    f"WITH c AS (SELECT disease_category, count(*) AS candidates FROM ({_CANDIDATES}) GROUP BY 1), "
    "o AS (SELECT *, row_number() OVER (ORDER BY candidates DESC, disease_category) AS pos, "
    "sum(candidates) OVER () AS total FROM c), "
    f"q AS (SELECT *, least(CASE WHEN disease_category = '{rules.CAPPED_CATEGORY}' THEN least({_RAW}, "
    f"floor({_N * rules.CAPPED_SHARE!r}::DOUBLE)) WHEN candidates < {_LO} THEN candidates ELSE "
    f"least(greatest({_RAW}, {_LO}), {_HI}) END, candidates) AS q0 FROM o), "
    f"s AS (SELECT *, {_N} - sum(q0) OVER () AS short, candidates - q0 AS spare, max(q0) OVER () AS maxq FROM q), "
    f"t AS (SELECT *, coalesce(sum(spare) {_EARLIER}, 0) AS spare_before, "
    "min(CASE WHEN q0 = maxq THEN pos END) OVER () AS first_max FROM s), "
    "v AS (SELECT *, CASE WHEN short > 0 THEN q0 + least(greatest(short - spare_before, 0), spare) "
    "WHEN short < 0 AND pos = first_max THEN q0 + short ELSE q0 END AS quota FROM t) "
    f"SELECT disease_category, candidates, quota::INTEGER AS quota, least(greatest({_N} - "
    f"coalesce(sum(greatest(quota, 0)) {_EARLIER}, 0), 0), greatest(quota, 0))::INTEGER AS take FROM v")
_ORDER = ("total_score_custom DESC, TRY_CAST(sn AS BIGINT) ASC NULLS LAST, sn ASC, total_score_adjusted DESC, "
          "array_to_string(warnings, ';') ASC")
_RANKED = (f"SELECT r.*, q.take FROM (SELECT *, row_number() OVER (PARTITION BY disease_category ORDER BY {_ORDER}) "
           f"AS category_rank FROM ({_CANDIDATES})) r JOIN ({_QUOTAS}) q USING (disease_category)")
_SELECTED = (
    f"WITH r AS ({_RANKED}), chosen AS (SELECT *, 'quota' AS source FROM r WHERE category_rank <= take), "
    f"rest AS (SELECT *, 'top_up' AS source, row_number() OVER (ORDER BY {_ORDER}) AS fill FROM r "
    "WHERE category_rank > take) SELECT * FROM chosen UNION ALL SELECT * EXCLUDE (fill) FROM rest "
    f"WHERE fill <= {_N} - (SELECT count(*) FROM chosen)")
CATEGORY_QUOTAS_SQL = _QUOTAS
TOP_PER_CATEGORY_SQL = (f"SELECT sn, disease_category, category_rank::INTEGER AS category_rank, total_score_custom "
                        f"FROM ({_RANKED}) WHERE category_rank <= take")
TOP_UP_SELECTION_SQL = f"SELECT sn, disease_category, total_score_custom, source FROM ({_SELECTED})"
DIVERSIFIED_TOP_N_SQL = (
    "SELECT * FROM (SELECT row_number() OVER (ORDER BY " + _ORDER + ")::INTEGER AS rank, sn, disease_category, "
    f"total_score_custom, total_score_adjusted, A, B, C, D, warnings FROM ({_SELECTED})) WHERE rank <= {_N}")
_SHORT = (f"SELECT * FROM (SELECT *, row_number() OVER (ORDER BY {_ORDER}) AS _rank FROM ({_SELECTED})) "
          f"WHERE _rank <= {_N}")
SELECTION_REPORT_SQL = (
    f"SELECT (SELECT count(*) FROM trial_master) AS analysed, (SELECT count(*) FROM ({_CANDIDATES})) AS active, "
    f"{_N}::INTEGER AS requested, count(*) AS selected, "
    "coalesce(histogram(disease_category), MAP {}::MAP(VARCHAR, BIGINT)) AS categories, "
    "coalesce(histogram(status), MAP {}::MAP(VARCHAR, BIGINT)) AS statuses, "
    "{'mean': avg(total_score_custom), 'median': median(total_score_custom), 'min': min(total_score_custom), "
    "'max': max(total_score_custom)} AS score, avg(A::DOUBLE) AS mean_A, avg(B::DOUBLE) AS mean_B, "
    "avg(C::DOUBLE) AS mean_C, avg(D::DOUBLE) AS mean_D, "
    "count(*) FILTER (WHERE greatest(len(warnings), 1) >= 1) AS with_warnings, "
    "printf('%.2f', avg(greatest(len(warnings), 1)::DOUBLE))::DOUBLE AS mean_warnings, "
    f"max(greatest(len(warnings), 1))::INTEGER AS max_warnings FROM ({_SHORT})")

REFERENCE_SQL = {
    "period_bounds": (period_bounds, PERIOD_BOUNDS_SQL),
    "integrity_warnings": (integrity_warnings, INTEGRITY_WARNINGS_SQL),
    "score_importance": (score_importance, SCORE_IMPORTANCE_SQL),
    "score_pressure": (score_pressure, SCORE_PRESSURE_SQL),
    "score_difficulty": (score_difficulty, SCORE_DIFFICULTY_SQL),
    "score_timing": (score_timing, SCORE_TIMING_SQL),
    "weighted_score": (weighted_score, WEIGHTED_SCORE_SQL),
    "attenuate_score": (attenuate_score, ATTENUATE_SCORE_SQL),
    "score_trials": (score_trials, SCORE_TRIALS_SQL),
    "filter_by_warnings": (filter_by_warnings, FILTER_BY_WARNINGS_SQL),
    "reweight_scores": (reweight_scores, REWEIGHT_SCORES_SQL),
    "categorize_diseases": (categorize_diseases, CATEGORIZE_DISEASES_SQL),
    "score_summary": (score_summary, SCORE_SUMMARY_SQL),
    "category_distribution": (category_distribution, CATEGORY_DISTRIBUTION_SQL),
    "category_score_summary": (category_score_summary, CATEGORY_SCORE_SUMMARY_SQL),
    "category_quotas": (category_quotas, CATEGORY_QUOTAS_SQL),
    "top_per_category": (top_per_category, TOP_PER_CATEGORY_SQL),
    "top_up_selection": (top_up_selection, TOP_UP_SELECTION_SQL),
    "diversified_top_n": (diversified_top_n, DIVERSIFIED_TOP_N_SQL),
    "selection_report": (selection_report, SELECTION_REPORT_SQL),
}
