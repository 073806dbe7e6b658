"""Audits of the master's key sequence and of the crawl log, and crawl planning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope import rules
from trialscope.functions import is_blank, sn_as_int, ustrip
from trialscope.functions.sqltext import numeric_key, utrim
from trialscope.operators import coverage as C
from trialscope.operators import screen
from trialscope.operators.clean import dummy_row_expr, title_without_status
from trialscope.operators.extract import layout_page_expr, parse_pages
from trialscope.plans import screening as screening_sql
from trialscope.session import new_work_dir
from trialscope.sources.sinks import export_json
from trialscope.sources.exports import import_trial_csv_files
from trialscope.sources.tables import exports, fetch_log, pages, scan_master, table_path
from trialscope.sources.tables import snapshots as read_snapshots


def distinct_keys(spark: SparkSession, root: str) -> DataFrame:
    """The set of trimmed, non-blank keys the master holds."""
    return C.distinct_keys(scan_master(spark, root))


def high_water_mark(spark: SparkSession, root: str) -> DataFrame:
    """The largest numeric master key and the resume point ten below it."""
    return C.high_water_mark(scan_master(spark, root))


def id_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Every gap between neighbouring numeric master keys, year boundaries included."""
    return C.id_gaps(scan_master(spark, root))


def id_gap_audit(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every gap in the key sequence; also writes the summary and the ten widest gaps as JSON."""
    out = out_dir or new_work_dir(spark, "id_gap_audit")
    master = scan_master(spark, root)
    gaps_path = f"{out}/gaps"
    C.id_gaps(master).write.mode("errorifexists").parquet(gaps_path)
    gaps = spark.read.parquet(gaps_path)
    export_json(C.gap_summary(master).coalesce(1), f"{out}/summary")
    export_json(C.largest_gaps(gaps).coalesce(1), f"{out}/largest")
    return gaps


def largest_gaps(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` widest gaps of the master's key sequence, ranked."""
    return C.largest_gaps(C.id_gaps(scan_master(spark, root)), k)


def gap_summary(spark: SparkSession, root: str) -> DataFrame:
    """Keys held, key range, number of gaps and IDs missing, in one row."""
    return C.gap_summary(scan_master(spark, root))


def year_coverage_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per key year: keys held against the key range and the first gaps inside it."""
    return C.year_coverage(scan_master(spark, root))


def missing_ids(spark: SparkSession, root: str) -> DataFrame:
    """Every ID missing inside a year's observed key range: the backfill request list."""
    return C.missing_ids(scan_master(spark, root))


def latest_keys(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ten largest distinct numeric keys, shown in ascending order."""
    return C.latest_keys(scan_master(spark, root), k)


def duplicate_master_keys(spark: SparkSession, root: str) -> DataFrame:
    """Trimmed keys stored more than once, with copies and distinct versions."""
    return C.duplicate_master_keys(scan_master(spark, root))


def plan_fetch_frontier(spark: SparkSession, root: str, last_year: int = 2025,
                        base_url: str = rules.DETAIL_URL) -> DataFrame:
    """IDs the next incremental crawl requests, from just below the high-water mark."""
    return C.fetch_frontier_since(scan_master(spark, root), last_year, base_url)


def full_crawl_frontier(spark: SparkSession, root: str, years: list[int] | None = None,
                        refresh_years: list[int] | None = None,
                        base_url: str = rules.DETAIL_URL) -> DataFrame:
    """IDs a full crawl of ``years`` requests, known trials skipped unless refreshed."""
    return C.full_crawl_frontier(spark, scan_master(spark, root), years or [2021, 2022],
                                 refresh_years, base_url)


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Hit, miss and skip counts per key year with running totals (identical rows once)."""
    return C.fetch_outcomes(fetch_log(spark, root))


def fetch_cutoff_replay(spark: SparkSession, root: str) -> DataFrame:
    """Hits each logged crawl fetched before its consecutive-miss stop rule fired."""
    return C.miss_run_cutoff(fetch_log(spark, root))


def daily_crawl_stops(spark: SparkSession, root: str, most_hits: int | None = 2) -> DataFrame:
    """Where each logged daily crawl stops, and whether the hit limit or a run of misses stops it."""
    return C.daily_crawl_stops(fetch_log(spark, root), most_hits)


def missing_id_causes(spark: SparkSession, root: str) -> DataFrame:
    """For every hole in the master's keys, what the other tables know of it, before IDs are fetched again.

    Each table is read once and reduced to its keys.
    """
    kept = ~dummy_row_expr(title_without_status(F.col("title")), F.col("title"))
    attempts = fetch_log(spark, root).filter(F.col("outcome").isin("hit", "miss")).distinct()
    layout = layout_page_expr()
    sources = [
        C.evidence(read_snapshots(spark, root), stored=kept, absent=~kept),
        C.evidence(parse_pages(pages(spark, root)), stored=~layout, absent=layout),
        C.evidence(import_trial_csv_files(exports(spark, root)), stored=F.lit(True)),
        C.evidence(attempts, hit=F.col("outcome") == "hit", absent=F.col("outcome") == "miss", attempts=F.lit(1), last_attempt=F.col("attempted_at")),
    ]
    return C.missing_id_causes(missing_ids(spark, root), sources)


def monthly_start_counts(spark: SparkSession, root: str) -> DataFrame:
    """Master rows per well-formed ``YYYY-MM`` start month (year-only and blank left out)."""
    m = ustrip(F.col("start_month"))
    return (scan_master(spark, root).select(m.alias("start_month"))
            .filter(F.col("start_month").rlike("^[0-9]{4}-(0[1-9]|1[0-2])$"))
            .groupBy("start_month").agg(F.count(F.lit(1)).alias("trials")))


def sponsor_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per trimmed sponsor: master rows, active rows and premium rows.

    One aggregation with conditional counts; its partial map-side step keeps
    the dominant sponsor from concentrating rows in one task.
    """
    m = scan_master(spark, root)
    active = F.coalesce(F.col("status").isin(*rules.ACTIVE_STATUSES), F.lit(False))
    premium = active & F.coalesce(screen.premium_condition(), F.lit(False))
    return (m.withColumn("sponsor", ustrip(F.col("sponsor")))
            .filter(~is_blank(F.col("sponsor")))
            .groupBy("sponsor")
            .agg(F.count(F.lit(1)).alias("trials"), F.count_if(active).alias("active"),
                 F.count_if(premium).alias("premium")))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Size, filled rows, blank cells and absent layout columns of the master, in one pass.

    The table is read with its own columns, not the declared ones, so that
    absent and additional columns show.
    """
    from trialscope.operators.profile import profile_table
    from trialscope.schema import MASTER_COLUMNS

    return profile_table(spark.read.parquet(table_path(root, "trial_master")), MASTER_COLUMNS)


# ------------------------------------------------------------ reference SQL

_KEY = numeric_key("sn")
_KEYS = f"(SELECT {_KEY} AS n FROM trial_master WHERE {_KEY} IS NOT NULL)"
_GAPS = (f"(SELECT p + 1 AS gap_start, n - 1 AS gap_end, n - p - 1 AS missing_count FROM "
         f"(SELECT n, lag(n) OVER (ORDER BY n) AS p FROM (SELECT DISTINCT n FROM {_KEYS})) WHERE n - p > 1)")
_YEAR_GAPS = (f"(SELECT y AS year, p + 1 AS gap_start, n - 1 AS gap_end, n - p - 1 AS missing_count FROM "
              f"(SELECT n, y, lag(n) OVER (PARTITION BY y ORDER BY n) AS p FROM "
              f"(SELECT n, TRY_CAST(substr(n::VARCHAR, 1, 4) AS INTEGER) AS y FROM {_KEYS})) WHERE n - p > 1)")

DISTINCT_KEYS_SQL = (f"SELECT DISTINCT {utrim('sn')} AS sn FROM trial_master "
                     f"WHERE sn IS NOT NULL AND {utrim('sn')} <> ''")
HIGH_WATER_MARK_SQL = (f"SELECT max(n) AS max_sn, CASE WHEN max(n) IS NOT NULL THEN greatest(0, max(n) - 10) END "
                       f"AS since FROM {_KEYS}")
ID_GAPS_SQL = f"SELECT * FROM {_GAPS}"
LARGEST_GAPS_SQL = (f"SELECT * FROM (SELECT row_number() OVER (ORDER BY missing_count DESC, gap_start)::INTEGER "
                    f"AS rank, gap_start, gap_end, missing_count FROM {_GAPS}) WHERE rank <= 10")
GAP_SUMMARY_SQL = (f"SELECT (SELECT count(*) FROM {_KEYS}) AS key_count, (SELECT min(n) FROM {_KEYS}) AS min_key, "
                   f"(SELECT max(n) FROM {_KEYS}) AS max_key, (SELECT count(*) FROM {_GAPS}) AS gap_count, "
                   f"(SELECT coalesce(sum(missing_count), 0)::BIGINT FROM {_GAPS}) AS missing_total")
MISSING_IDS_SQL = (f"SELECT unnest(generate_series(gap_start, gap_end)) AS sn_num, year FROM {_YEAR_GAPS}")
LATEST_KEYS_SQL = (f"SELECT row_number() OVER (ORDER BY n)::INTEGER AS position, n AS sn_num FROM "
                   f"(SELECT DISTINCT n FROM {_KEYS} ORDER BY n DESC LIMIT 10)")
YEAR_COVERAGE_SQL = (
    f"WITH k AS (SELECT n, TRY_CAST(substr(n::VARCHAR, 1, 4) AS INTEGER) AS year FROM {_KEYS}), "
    f"y AS (SELECT year, count(*) AS key_count, min(n) AS min_key, max(n) AS max_key FROM k GROUP BY year), "
    f"g AS (SELECT year, count(*) AS gap_count, list({{'gap_start': gap_start, 'gap_end': gap_end, "
    f"'missing_count': missing_count}} ORDER BY gap_start) FILTER (WHERE pos <= 5) AS first_gaps FROM "
    f"(SELECT *, row_number() OVER (PARTITION BY year ORDER BY gap_start) AS pos FROM {_YEAR_GAPS}) "
    f"GROUP BY year) "
    f"SELECT y.year, key_count, min_key, max_key, max_key - min_key + 1 AS expected, "
    f"max_key - min_key + 1 - key_count AS missing, coalesce(gap_count, 0) AS gap_count, "
    f"coalesce(first_gaps, []) AS first_gaps FROM y LEFT JOIN g USING (year)")
DUPLICATE_MASTER_KEYS_SQL = (
    f"SELECT k AS sn, count(*) AS copies, count(DISTINCT (k, status, title, sponsor, location, disease_group, "
    f"disease, phase, period, start_month, end_month, sex, age, target, approved_on, modified_on, inquiry, "
    f"site_1, site_2, site_3, site_4, site_5, views, registered_on)) AS distinct_rows FROM "
    f"(SELECT *, {utrim('sn')} AS k FROM trial_master) WHERE k IS NOT NULL AND k <> '' GROUP BY k "
    f"HAVING count(*) > 1")
MONTHLY_START_COUNTS_SQL = (
    f"SELECT m AS start_month, count(*) AS trials FROM (SELECT {utrim('start_month')} AS m FROM trial_master) "
    f"WHERE regexp_full_match(m, '[0-9]{{4}}-(0[1-9]|1[0-2])') GROUP BY m")
FETCH_OUTCOMES_SQL = (
    "SELECT year, hits, misses, skips, sum(hits) OVER w AS cum_hits, sum(misses) OVER w AS cum_misses, "
    "sum(skips) OVER w AS cum_skips FROM (SELECT TRY_CAST(substr(sn_num::VARCHAR, 1, 4) AS INTEGER) AS year, "
    "count(*) FILTER (WHERE outcome = 'hit') AS hits, count(*) FILTER (WHERE outcome = 'miss') AS misses, "
    "count(*) FILTER (WHERE outcome = 'skip') AS skips FROM (SELECT DISTINCT * FROM fetch_log) GROUP BY 1) "
    "WINDOW w AS (ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)")
FETCH_CUTOFF_REPLAY_SQL = (
    "WITH d AS (SELECT run_id, mode, sn_num, bool_or(outcome = 'hit') AS hit, bool_or(outcome = 'miss') AS miss "
    "FROM (SELECT DISTINCT * FROM fetch_log) GROUP BY ALL), "
    "s AS (SELECT *, CASE WHEN mode = 'full' THEN TRY_CAST(substr(sn_num::VARCHAR, 1, 4) AS INTEGER) ELSE 0 END "
    "AS seg, CASE WHEN mode = 'daily' THEN 20 WHEN mode = 'full' THEN 10 END AS k, "
    "(NOT hit AND miss)::INTEGER AS is_miss FROM d), "
    "r AS (SELECT *, sum(is_miss) OVER w AS misses FROM s WINDOW w AS (PARTITION BY run_id, mode, seg ORDER BY "
    "sn_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)), "
    "q AS (SELECT *, misses - coalesce(max(CASE WHEN hit THEN misses END) OVER (PARTITION BY run_id, mode, seg "
    "ORDER BY sn_num ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS run_len FROM r), "
    "t AS (SELECT *, min(CASE WHEN k IS NOT NULL AND is_miss = 1 AND run_len >= k THEN sn_num END) OVER "
    "(PARTITION BY run_id, mode, seg) AS stop FROM q) "
    "SELECT run_id, sn_num, mode FROM t WHERE hit AND (stop IS NULL OR sn_num < stop)")
SPONSOR_ACTIVITY_SQL = (
    f"SELECT {utrim('sponsor')} AS sponsor, count(*) AS trials, count(*) FILTER (WHERE status IN ('승인완료', "
    f"'모집중')) AS active, count(*) FILTER (WHERE {screening_sql.PREMIUM_CONDITION_SQL}) AS premium "
    f"FROM trial_master WHERE {utrim('sponsor')} <> '' GROUP BY 1")
_LAYOUT = ["sn", "status", "title", "sponsor", "location", "disease_group", "disease", "phase", "period",
           "start_month", "end_month", "sex", "age", "target", "approved_on", "modified_on", "inquiry",
           "site_1", "site_2", "site_3", "site_4", "site_5", "views", "registered_on"]
_BLANKS = " + ".join(f"(CASE WHEN coalesce({utrim(c)}, '') = '' THEN 1 ELSE 0 END)" for c in _LAYOUT)
TABLE_PROFILE_SQL = (
    f"SELECT count(*) AS row_count, {len(_LAYOUT)}::INTEGER AS column_count, "
    f"count(*) FILTER (WHERE b < {len(_LAYOUT)}) AS filled_rows, coalesce(sum(b), 0)::BIGINT AS blank_cells, "
    f"[]::VARCHAR[] AS missing_columns FROM (SELECT {_BLANKS} AS b FROM trial_master)")
_URL = "regexp_replace('{base}' || n::VARCHAR, '([^:/])/{{2,}}', '\\1/', 'g')"
PLAN_FETCH_FRONTIER_SQL = (
    f"WITH h AS (SELECT greatest(0, max(n) - 10) AS since FROM {_KEYS}), "
    "y AS (SELECT since, TRY_CAST(substr(since::VARCHAR, 1, 4) AS BIGINT) AS y FROM h WHERE since IS NOT NULL), "
    "r AS (SELECT since + 1 AS lo, y * 100000 + 99999 AS hi FROM y UNION ALL "
    "SELECT yr * 100000 + 1, yr * 100000 + 99999 FROM (SELECT unnest(generate_series(y + 1, 2025)) AS yr FROM y)) "
    "SELECT n AS sn_num, " + _URL.format(base=rules.DETAIL_URL) + " AS url FROM "
    "(SELECT unnest(generate_series(lo, hi)) AS n FROM r WHERE lo <= hi)")
FULL_CRAWL_FRONTIER_SQL = (
    "SELECT n AS sn_num, " + _URL.format(base=rules.DETAIL_URL) + " AS url FROM "
    "(SELECT unnest(generate_series(y * 100000 + 1, y * 100000 + 99999)) AS n FROM (SELECT unnest([2021, 2022]) "
    f"AS y)) WHERE n NOT IN (SELECT n FROM {_KEYS})")


def crawl_freshness(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2025, 9, 15)) -> DataFrame:
    """Per key year, how fresh the crawl's view of each trial is.

    For every trimmed numeric key, its latest snapshot time; then per key
    year: trials seen, the oldest and newest of those latest fetches, and
    the mean and maximum age in whole days at ``as_of``. Years whose trials
    were last seen long ago are the ones a refresh crawl should revisit
    first. Both steps are aggregations, reduced map-side.
    """
    snaps = read_snapshots(spark, root)
    latest = (snaps.select(sn_as_int(F.col("sn")).alias("sn_num"), "fetched_at")
              .filter(F.col("sn_num").isNotNull())
              .groupBy("sn_num").agg(F.max("fetched_at").alias("latest")))
    age = F.datediff(F.lit(as_of.date()), F.to_date("latest"))
    return (latest.groupBy(C.key_year(F.col("sn_num")).alias("year"))
            .agg(F.count(F.lit(1)).alias("trials"), F.min("latest").alias("oldest_latest"),
                 F.max("latest").alias("newest_latest"), F.avg(age).alias("mean_age_days"),
                 F.max(age).alias("max_age_days")))


CRAWL_FRESHNESS_SQL = (
    "SELECT TRY_CAST(substr(n::VARCHAR, 1, 4) AS INTEGER) AS year, count(*) AS trials, min(latest) AS "
    "oldest_latest, max(latest) AS newest_latest, avg(date_diff('day', latest::DATE, DATE '2025-09-15')) AS "
    "mean_age_days, max(date_diff('day', latest::DATE, DATE '2025-09-15')) AS max_age_days FROM "
    f"(SELECT {numeric_key('sn')} AS n, max(fetched_at) AS latest FROM trial_snapshots WHERE {numeric_key('sn')} "
    "IS NOT NULL GROUP BY 1) GROUP BY 1")

DAILY_CRAWL_STOPS_SQL = """
    WITH ids AS (SELECT run_id, sn_num, bool_or(outcome = 'hit') AS hit, bool_or(outcome = 'miss') AND NOT bool_or(outcome = 'hit') AS miss
                 FROM fetch_log WHERE mode = 'daily' GROUP BY ALL),
    walked AS (SELECT *, sum(hit::INT) OVER w AS hits, sum(miss::INT) OVER w AS misses, row_number() OVER w AS place, count(*) OVER (PARTITION BY run_id) AS size
               FROM ids WINDOW w AS (PARTITION BY run_id ORDER BY sn_num)),
    runs AS (SELECT *, sum(miss::INT) OVER (PARTITION BY run_id, hits ORDER BY sn_num) AS in_row FROM walked),
    ends AS (SELECT *, CASE WHEN hit AND hits = 2 THEN 'limit' WHEN miss AND in_row = 20 THEN 'misses' WHEN place = size THEN 'end' END AS reason FROM runs)
    SELECT run_id, reason AS stop_reason, sn_num AS last_sn, hits::BIGINT AS hits, misses::BIGINT AS misses, size - place AS remaining
    FROM ends WHERE reason IS NOT NULL QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY sn_num) = 1"""
