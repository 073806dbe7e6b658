"""Cleaning, loading and refreshing the master table, and publishing the lead views.

Jobs that change the master never rewrite files: they write new ones and
publish a new version of it (see ``sources.versions``), which every later job
reads. The version before stays readable, and a failed run leaves the master
as it was.
"""

from __future__ import annotations

import json
import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trialscope import rules
from trialscope.functions import WS_CLASS, is_blank, sn_as_int, ustrip
from trialscope.functions.sqltext import MASTER_LIST, numeric_key, utrim
from trialscope.functions.ordering import number_rows
from trialscope.operators import clean as CL
from trialscope.operators import extract as EX
from trialscope.operators import ingest as IN
from trialscope.operators.coverage import key_order
from trialscope.operators.records import to_crawled_rows
from trialscope.plans import coverage, screening
from trialscope.schema import MASTER_COLUMNS, VIEW_NAMES, master_layout
from trialscope.session import new_work_dir
from trialscope.sources.exports import dated_records, first_exported
from trialscope.sources.sinks import count_rows, export_csv, export_json, new_version, snapshot_table
from trialscope.sources.tables import contacts, exports, pages, scan_master, scan_master_ordered, snapshots, version_rows
from trialscope.sources.versions import Version, change, folders_added, store_of, write_rows, year_of_key

log = logging.getLogger(__name__)
SNAPSHOT_KEYS = ["sn", "batch_id", "fetched_at"]


# ----------------------------------------------------------------- cleaning


def split_period(spark: SparkSession, root: str) -> DataFrame:
    """Start and end months parsed from each crawled row's period."""
    return CL.split_period(snapshots(spark, root)).select(*SNAPSHOT_KEYS, "period", "start_month", "end_month")


def split_status_title(spark: SparkSession, root: str) -> DataFrame:
    """The status word moved out of each crawled title."""
    return CL.split_status_title(snapshots(spark, root)).select(*SNAPSHOT_KEYS, "status", "title")


def normalize_site_names(spark: SparkSession, root: str) -> DataFrame:
    """Each crawled site name shortened to its hospital or clinic, one row per site."""
    s = snapshots(spark, root)
    return (s.select(*SNAPSHOT_KEYS, F.posexplode("sites").alias("pos", "site"))
            .select(*SNAPSHOT_KEYS, (F.col("pos") + 1).cast("int").alias("site_no"),
                    CL.site_name(F.col("site.name")).alias("site_name")))


def flag_garbage_titles(spark: SparkSession, root: str) -> DataFrame:
    """Whether each crawled row's cleaned title is blank, navigation text or too long."""
    return CL.flag_garbage_titles(snapshots(spark, root)).select(*SNAPSHOT_KEYS, "garbage")


def drop_dummy_rows(spark: SparkSession, root: str) -> DataFrame:
    """Crawled rows that hold a real trial, with the status-stripped title."""
    return CL.drop_dummy_rows(snapshots(spark, root)).select(*SNAPSHOT_KEYS, "title")


def clean_trial_snapshots(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Clean every crawled row once, write the clean table and report the counts."""
    out = out_dir or new_work_dir(spark, "clean_trial_snapshots")
    # Both counts are taken while the rows are written, so the input is read once.
    read, kept = Observation("rows read"), Observation("rows kept")
    raw = snapshots(spark, root).observe(
        read, F.count(F.lit(1)).alias("rows_in"), F.max(F.size("sites")).alias("most_sites"))
    clean = CL.clean_output(CL.clean_trials(raw)).observe(kept, F.count(F.lit(1)).alias("rows_out"))
    clean.write.mode("errorifexists").parquet(f"{out}/clean")
    counts = read.get | kept.get
    report = CL.report_figures(spark.createDataFrame([counts], "rows_in long, rows_out long, most_sites int"))
    export_json(report.coalesce(1), f"{out}/report")
    log.info("cleaning counts: %s", counts)
    return spark.read.parquet(f"{out}/clean")


def cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows in and out, dummy rows removed and site columns dropped by one cleaning run."""
    return CL.cleaning_report(snapshots(spark, root))


def conform_master_layout(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned crawl rows in the 24-column master layout, placed by name."""
    return CL.conform_master_layout(CL.clean_trials(snapshots(spark, root)))


def new_trials(spark: SparkSession, root: str) -> DataFrame:
    """Crawled rows whose trimmed key the master does not hold yet."""
    return IN.new_trials(snapshots(spark, root), scan_master(spark, root))


# -------------------------------------------------------------- loading


def clean_increment(spark: SparkSession, crawled: DataFrame) -> DataFrame:
    """Clean ``crawled`` rows once into a folder of this run and read them back.

    Every later step of a job (new keys, counts, views) reads this written
    table, so the cleaning runs once and lineage stops here.
    """
    return _written(spark, CL.clean_trials(crawled))


def _written(spark: SparkSession, clean: DataFrame) -> DataFrame:
    path = new_work_dir(spark, "clean_increment")
    clean.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def job_store(spark: SparkSession, work: str | None, job: str) -> str:
    """The lasting master's folder: ``work``, else the one the session names, else a folder of this run alone."""
    return store_of(spark, work) or new_work_dir(spark, job)


def _rows_in(spark: SparkSession, store: str, folders: list[str], sites: int) -> DataFrame:
    """Rows of some folders of a store; an empty table for none."""
    layout = StructType([StructField(c, StringType()) for c in master_layout(sites)])
    return spark.read.schema(layout).parquet(*[f"{store}/{f}" for f in folders]) if folders else spark.createDataFrame([], layout)


def added_rows(spark: SparkSession, store: str, job: str, sites: int = 5) -> DataFrame:
    """All rows that runs of ``job`` have added to the master in ``store``."""
    return _rows_in(spark, store, folders_added(spark, store, job), sites)


def load_new_trials(spark: SparkSession, root: str, clean: DataFrame, store: str, job: str, sites: int = 5,
                    order: tuple[str, ...] = IN.FETCH_ORDER) -> tuple[DataFrame, dict]:
    """Add one master row per clean key that the master lacks; the rows added and a report.

    The report has the rows ``processed``, the ``new`` ones added and the rows
    of ``existing`` trials. The master's keys are read before anything is
    written; if they cannot be read the job fails with no output. If another
    job changes the master meanwhile, the new keys are looked for again, so no
    trial is added twice. All 30 site columns are kept; ``sites`` of them are
    returned. Of a key's rows the first by ``order`` is taken.
    """
    added: dict[str, str] = {}

    def add(now: Version) -> Version:
        rows = IN.rows_to_append(clean, version_rows(spark, root, store, now), rules.MAX_SITES, order)
        added.clear()
        added.update(write_rows(spark, store, rows, now))
        return now.with_added(added)

    change(spark, store, job, add)
    rows = _rows_in(spark, store, list(added.values()), sites)
    keyed = clean.select(ustrip(F.col("sn")).alias("sn"))
    mine = keyed.join(rows.select("sn", F.lit(True).alias("new")), "sn", "left")
    counts = mine.agg(F.count(F.lit(1)).alias("processed"), F.count_if(F.col("new").isNull() & (F.col("sn") != "")).alias("existing")).first()
    report = {"processed": counts.processed, "new": count_rows(rows), "existing": counts.existing}
    log.info("%s: %s", job, json.dumps(report))
    _write_report(spark, {"job": job, **report}, store)
    return rows, report


def _load(spark: SparkSession, root: str, crawled: DataFrame, store: str, job: str, sites: int = 5) -> DataFrame:
    """Clean ``crawled`` rows, add those of new keys to the lasting master in ``store`` and report."""
    scan_master(spark, root, store)  # refuses a master without keys before anything is written
    return load_new_trials(spark, root, clean_increment(spark, crawled), store, job, sites)[0]


def initial_master_load(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Load cleaned snapshots into the master, new keys only; returns the rows added.

    ``work`` is the folder of the lasting master: a second run with the same
    folder adds nothing. Without it, and without a folder that the session
    names, the run starts from the original master alone.
    """
    return _load(spark, root, snapshots(spark, root), job_store(spark, work, "initial_master_load"), "initial_master_load")


def crawled_pages(spark: SparkSession, root: str) -> DataFrame:
    """The trials of all stored pages as crawled rows; of pages fetched at one time the smaller ``page_id`` comes first."""
    records = EX.assemble_records(EX.parse_pages(pages(spark, root)))
    return to_crawled_rows(records.withColumn("batch_id", F.col("page_id")))


def load_trial_pages(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """From stored pages to the master, without publishing lists: for filling it before the daily job takes over.

    Returns the rows added; ``work`` is as in ``initial_master_load``.
    """
    return _load(spark, root, crawled_pages(spark, root), job_store(spark, work, "load_trial_pages"), "load_trial_pages")


def load_crawled_pages(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Daily job from stored pages: extract and clean trials, add those the master lacks, rebuild the lead lists.

    Writes the raw records, the rows added and the lists. Returns the rows
    added; ``work`` is as in ``initial_master_load``.
    """
    store = job_store(spark, work, "load_crawled_pages")
    scan_master(spark, root, store)
    crawled_pages(spark, root).write.mode("errorifexists").parquet(raw := new_version(store, "raw_records"))
    added = _load(spark, root, spark.read.parquet(raw), store, "load_crawled_pages")
    publish_current(spark, root, store)
    return added


def load_export_files(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """First full load: the earliest record of each trial in the exported files, added where the master lacks the trial.

    Returns the rows added, with all 30 site columns; ``work`` is as in
    ``initial_master_load``.
    """
    records = first_exported(dated_records(exports(spark, root)))
    store = job_store(spark, work, "load_export_files")
    return _load(spark, root, to_crawled_rows(records), store, "load_export_files", rules.MAX_SITES)


def _write_report(spark: SparkSession, report: dict, work: str) -> None:
    export_json(spark.createDataFrame([report]).coalesce(1), new_version(work, "report"))


def publish_views(spark: SparkSession, master: DataFrame, lead_contacts: DataFrame,
                  views_root: str) -> str:
    """Write a new version of all three lead views; every view is replaced, empty ones too.

    The version folder holds ``all`` (every view row), one table per view
    (``premium``, ``recruiting``, ``approved``; an empty view is an empty
    table, never left with old rows) and ``contacts``, the statuses known for
    each view and trial, also of trials that are off the list now. Returns
    the version folder.
    """
    version = new_version(views_root, "lead_views")
    IN.lead_views(master, lead_contacts).write.mode("errorifexists").parquet(f"{version}/all")
    published = spark.read.parquet(f"{version}/all")
    for view in VIEW_NAMES:
        published.filter(F.col("view") == view).write.mode("errorifexists").parquet(f"{version}/{view}")
    kept = IN.latest_contacts(lead_contacts).select("view", "sn", F.coalesce("carried", F.lit("")).alias("contact_status"))
    kept.write.mode("errorifexists").parquet(f"{version}/contacts")
    return version


def publish_current(spark: SparkSession, root: str, store: str, folder: str | None = None) -> str:
    """Publish the lead views of the current master, with the statuses that the last publication left.

    Statuses edited by hand since, in ``lead_contacts``, win over those. The
    three views and the statuses become current in one step. Returns their
    folder.
    """
    def publish_for(now: Version) -> Version:
        kept = spark.read.parquet(f"{store}/{now.views}/contacts") if now.views else None
        known = IN.all_contacts(contacts(spark, root), kept)
        master = version_rows(spark, root, store, now)
        path = publish_views(spark, master, known, f"{store}/{folder}" if folder else store)
        return replace(now, views=path.removeprefix(f"{store}/"))

    return f"{store}/{change(spark, store, 'publish_lead_views', publish_for).views}"


def daily_master_update(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Clean the increment, append unseen keys to the master, rebuild the lead views.

    The whole ``trial_snapshots`` table is the increment. Returns the rows
    added; the views are rebuilt even when nothing was new. ``work`` is the
    folder of the lasting master, as in ``initial_master_load``; every job
    reads the added rows when given the same folder.
    """
    store = job_store(spark, work, "daily_master_update")
    added = _load(spark, root, snapshots(spark, root), store, "daily_master_update")
    publish_current(spark, root, store)
    return added


def refresh_master_years(spark: SparkSession, root: str, work: str | None = None, years: list[int] | None = None,
                         clean: DataFrame | None = None) -> DataFrame:
    """Replace master rows with each trial's freshest clean snapshot, as a new master version.

    With ``years``, only trials of these key years are refreshed. Years
    without a fresh row keep their files; only the first refresh, which takes
    over the original table, writes all of them. A caller that has cleaned the
    snapshots already gives their rows as ``clean``. Returns the whole master.
    """
    store = job_store(spark, work, "refresh_master_years")
    scan_master(spark, root, store)
    crawled = snapshots(spark, root)
    if years is not None:
        crawled = crawled.where(year_of_key().isin(*map(str, years)))
    fresh = (clean_increment(spark, crawled) if clean is None else clean).filter(~is_blank("sn"))

    def refresh(now: Version) -> Version:
        # While the original table belongs to the master, every year is written, whichever have fresh rows.
        touched = set(now.years) if now.original else {r.year for r in fresh.select(year_of_key().alias("year")).distinct().collect()}
        if not touched and not now.original:
            return now
        master = version_rows(spark, root, store, now, rules.MAX_SITES, touched)
        return now.with_replaced(write_rows(spark, store, IN.upsert_refresh(master, fresh), now), touched)

    change(spark, store, "refresh_master_years", refresh)
    return scan_master(spark, root, store)


def reconcile_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each requested backfill ID marked found or absent among the fetched rows."""
    return IN.reconcile_ids(IN.requested_ids(scan_master(spark, root)), snapshots(spark, root))


def backfill_missing_trials(spark: SparkSession, root: str, work: str | None = None, clean: DataFrame | None = None) -> DataFrame:
    """Fill holes inside each year's key range from fetched rows; existing rows always win.

    Writes the request list with each ID marked found or absent, and adds the
    found rows to the master; the rows it had stay in their files, and the
    version before stays readable. A caller that has cleaned the snapshots
    already gives their rows as ``clean``. Returns the whole master, one row
    per key.
    """
    store = job_store(spark, work, "backfill_missing_trials")
    crawled = snapshots(spark, root)
    marked = IN.reconcile_ids(IN.requested_ids(scan_master(spark, root, store)), crawled)
    # An ID marked absent has garbage titles at most, which cleaning drops.
    found = spark.read.parquet(snapshot_table(marked, store, "requested")).filter("found").select("sn_num")
    wanted = (crawled if clean is None else clean).withColumn("sn_num", sn_as_int(F.col("sn"))).join(found, "sn_num", "left_semi").drop("sn_num")
    increment = clean_increment(spark, wanted) if clean is None else _written(spark, wanted)
    load_new_trials(spark, root, increment, store, "backfill_missing_trials")
    return IN.merged_master(scan_master_ordered(spark, root, store))


# ---------------------------------------------------------------- views


def carry_contact_status(spark: SparkSession, root: str) -> DataFrame:
    """Lead-view rows with the contact status kept for that view and trial."""
    views = IN.view_rows(scan_master(spark, root))
    return IN.carry_contact_status(views, contacts(spark, root)).select("view", "sn", "contact_status")


def publish_lead_views(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Rebuild all three lead views with carried contact statuses and report the funnel."""
    from trialscope.operators import screen

    store = job_store(spark, work, "publish_lead_views")
    views = publish_current(spark, root, store)
    export_json(screen.premium_funnel(scan_master(spark, root, store)).coalesce(1), new_version(store, "premium_funnel"))
    return spark.read.parquet(f"{views}/all")


def contact_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lead-view rows per view and carried contact status."""
    return (carry_contact_status(spark, root).groupBy("view", "contact_status")
            .agg(F.count(F.lit(1)).alias("rows")))


# ------------------------------------------------------------ crawl history


def stale_master_status(spark: SparkSession, root: str) -> DataFrame:
    """Master trials whose stored status differs from their latest crawl's status."""
    clean = CL.clean_trials(snapshots(spark, root))
    return IN.stale_master_status(scan_master_ordered(spark, root), clean)


def status_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Each trial's first snapshot and every later change of status."""
    return IN.status_changes(CL.clean_trials(snapshots(spark, root)))


# ---------------------------------------------------------------- export


def export_master_csv(spark: SparkSession, root: str, out_dir: str | None = None, work: str | None = None) -> DataFrame:
    """Master as header CSV in key order: numeric keys by value, others by text, ties in stored order.

    Rows that load jobs have added to the lasting master in ``work`` are exported too.
    """
    out = out_dir or new_work_dir(spark, "export_master_csv")
    m = scan_master_ordered(spark, root, work)
    order = key_order(["_file", "_row"])
    filled = m.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in MASTER_COLUMNS], "_file", "_row")
    numbered = number_rows(filled, order).select("position", *MASTER_COLUMNS)
    numbered.write.mode("errorifexists").parquet(f"{out}/numbered")
    # The numbered rows keep the range-partitioned order of the sort (partition
    # i holds positions before partition i + 1), so sorting within partitions
    # is enough for part files that read in key order; no second global sort.
    in_order = numbered.sortWithinPartitions("position").select(*MASTER_COLUMNS)
    export_csv(in_order, f"{out}/csv", bom=False)
    return spark.read.parquet(f"{out}/numbered")


# ------------------------------------------------------------ reference SQL

_SEP = f"{WS_CLASS}*[~\\-–]{WS_CLASS}*"
_M = "(1[0-2]|0[1-9]|[1-9])"
_DAY = "(3[01]|[12][0-9]|0[1-9]|[1-9]| [1-9])"


def _month_sql(piece: str) -> str:
    s = utrim(piece)
    full = "|".join(f"[0-9]{{4}}{sep}{_M}{sep}{_DAY}" for sep in ("-", "\\.", "/"))
    y = f"substr({s}, 1, 4)"
    m = f"regexp_extract({s}, '^[0-9]{{4}}[-./]([0-9]+)', 1)"
    d = f"replace(regexp_extract({s}, '[-./]( ?[0-9]+)$', 1), ' ', '')"
    kor = f"([0-9]{{4}}){WS_CLASS}*년{WS_CLASS}*([0-9]{{1,2}}){WS_CLASS}*월"
    kor_y = f"([0-9]{{4}}){WS_CLASS}*년"
    digits = f"regexp_replace({s}, '[^0-9]', '', 'g')"
    return (f"(CASE WHEN {s} IS NULL OR {s} = '' THEN NULL "
            f"WHEN regexp_full_match({s}, '{full}') AND TRY(make_date({y}::INTEGER, {m}::INTEGER, {d}::INTEGER)) "
            f"IS NOT NULL THEN {y} || '-' || lpad({m}, 2, '0') "
            f"WHEN regexp_full_match({s}, '[0-9]{{4}}[-./]{_M}') THEN {y} || '-' || lpad({m}, 2, '0') "
            f"WHEN regexp_matches({s}, '{kor}') THEN regexp_extract({s}, '{kor}', 1) || '-' || "
            f"lpad(regexp_extract({s}, '{kor}', 2), 2, '0') "
            f"WHEN regexp_matches({s}, '{kor_y}') THEN regexp_extract({s}, '{kor_y}', 1) "
            f"WHEN length({digits}) >= 6 THEN substr({digits}, 1, 4) || '-' || substr({digits}, 5, 2) "
            f"WHEN length({digits}) = 4 THEN {digits} END)")


_PIECES = f"string_split_regex({utrim('period')}, '{_SEP}')"
_PBLANK = f"({utrim('period')} IS NULL OR {utrim('period')} = '')"
_START = f"(CASE WHEN {_PBLANK} THEN NULL ELSE {_month_sql(_PIECES + '[1]')} END)"
_END = f"(CASE WHEN {_PBLANK} OR len({_PIECES}) < 2 THEN NULL ELSE {_month_sql(_PIECES + '[2]')} END)"
_PREFIX = CL.STATUS_PREFIX
_STATUS = f"coalesce(regexp_extract({utrim('title')}, '{_PREFIX}', 1), '')"
_TITLE = utrim(f"regexp_replace({utrim('title')}, '{_PREFIX}', '')")


def _site_sql(name: str) -> str:
    t = f"regexp_replace({utrim(name)}, '^[\"'' ]+|[\"'' ]+$', '', 'g')"
    hosp = f"regexp_extract({t}, '([^\\n]+?병원)', 1)"
    clinic = f"regexp_extract({t}, '([^\\n]+?의원)', 1)"
    return (f"(CASE WHEN {t} IS NULL OR {t} = '' THEN {t} WHEN {hosp} <> '' THEN {utrim(hosp)} "
            f"WHEN {clinic} <> '' THEN {utrim(clinic)} ELSE {utrim(f'split_part({t}, chr(44), 1)')} END)")


def _garbage_sql(title: str, phrases: list[str]) -> str:
    t = utrim(title)
    hits = " + ".join(f"(CASE WHEN contains(coalesce({t}, ''), '{p}') THEN 1 ELSE 0 END)" for p in phrases)
    return f"(coalesce({t} = '', true) OR ({hits}) >= 2 OR coalesce(length({t}) > 300, false))"


def _blank_sql(c: str) -> str:
    return f"coalesce({utrim(c)} = '', true)"


_GARBAGE = _garbage_sql(_TITLE, rules.GARBAGE_PHRASES)
_DUMMY = f"({_GARBAGE} OR ({_blank_sql('sponsor')} AND {_blank_sql('phase')} AND {_blank_sql('approved_on')}))"
CLEAN_SQL = (
    f"SELECT sn, batch_id, {_STATUS} AS status, {_TITLE} AS title, sponsor, location, disease_group, disease, "
    f"phase, period, {_START} AS start_month, {_END} AS end_month, sex, age, target, approved_on, modified_on, "
    f"inquiry, list_transform(sites, lambda x: {_site_sql('x.name')}) AS sites, extras, fetched_at "
    f"FROM trial_snapshots WHERE NOT {_DUMMY}")
_LAID = (
    f"SELECT coalesce({utrim('sn')}, '') AS sn, "
    + ", ".join(f"coalesce({c}, '') AS {c}" for c in MASTER_COLUMNS[1:17])
    + ", " + ", ".join(f"coalesce(sites[{i}], '') AS site_{i}" for i in range(1, 6))
    + f", '' AS views, '' AS registered_on, fetched_at, batch_id FROM ({CLEAN_SQL})")
_MASTER_KEYS = f"SELECT DISTINCT {utrim('sn')} AS sn FROM trial_master WHERE {utrim('sn')} <> ''"
_APPENDED = (
    f"SELECT {MASTER_LIST} FROM (SELECT *, row_number() OVER (PARTITION BY sn ORDER BY fetched_at, batch_id, "
    f"{MASTER_LIST}) AS _k FROM ({_LAID}) WHERE sn <> '' AND sn NOT IN ({_MASTER_KEYS})) WHERE _k = 1")

SPLIT_PERIOD_SQL = (f"SELECT sn, batch_id, fetched_at, period, {_START} AS start_month, {_END} AS end_month "
                    "FROM trial_snapshots")
SPLIT_STATUS_TITLE_SQL = f"SELECT sn, batch_id, fetched_at, {_STATUS} AS status, {_TITLE} AS title FROM trial_snapshots"
NORMALIZE_SITE_NAMES_SQL = (
    f"SELECT sn, batch_id, fetched_at, site_no::INTEGER AS site_no, {_site_sql('site.name')} AS site_name FROM "
    "(SELECT sn, batch_id, fetched_at, unnest(sites) AS site, unnest(generate_series(1, len(sites))) AS site_no "
    "FROM trial_snapshots)")
FLAG_GARBAGE_TITLES_SQL = f"SELECT sn, batch_id, fetched_at, {_GARBAGE} AS garbage FROM trial_snapshots"
DROP_DUMMY_ROWS_SQL = f"SELECT sn, batch_id, fetched_at, {_TITLE} AS title FROM trial_snapshots WHERE NOT {_DUMMY}"
CLEAN_TRIAL_SNAPSHOTS_SQL = f"SELECT * EXCLUDE (fetched_at) FROM ({CLEAN_SQL})"
CLEANING_REPORT_SQL = (
    f"SELECT count(*) AS rows_in, count(*) FILTER (WHERE NOT {_DUMMY}) AS rows_out, "
    f"count(*) FILTER (WHERE {_DUMMY}) AS dummy_rows_removed, least(coalesce(max(len(sites)), 0), 30)::INTEGER "
    "AS max_sites, (2 * least(coalesce(max(len(sites)), 0), 30) + 1)::INTEGER AS site_columns_dropped "
    "FROM trial_snapshots")
CONFORM_MASTER_LAYOUT_SQL = f"SELECT {MASTER_LIST} FROM ({_LAID})"
NEW_TRIALS_SQL = (f"SELECT * FROM trial_snapshots WHERE {utrim('sn')} <> '' AND {utrim('sn')} NOT IN "
                  f"({_MASTER_KEYS})")
INITIAL_MASTER_LOAD_SQL = _APPENDED
DAILY_MASTER_UPDATE_SQL = _APPENDED
STATUS_CHANGE_LOG_SQL = (
    "SELECT sn, fetched_at, batch_id, previous_status, status FROM (SELECT *, lag(status) OVER w AS "
    "previous_status, row_number() OVER w AS _k FROM (SELECT DISTINCT " + utrim("sn") + " AS sn, fetched_at, "
    f"batch_id, status FROM (SELECT DISTINCT * FROM ({CLEAN_SQL}))) WINDOW w AS (PARTITION BY sn ORDER BY "
    "fetched_at, batch_id, status)) WHERE _k = 1 OR previous_status IS DISTINCT FROM status")

_VIEW_ROWS = (
    f"SELECT 'premium' AS view, {MASTER_LIST}, domestic_target, duration_months FROM ({screening.PREMIUM_TRIALS_SQL}) "
    f"UNION ALL SELECT view, {MASTER_LIST}, NULL::BIGINT, NULL::INTEGER FROM ({screening.STATUS_VIEWS_SQL})")
_KEPT_CONTACTS = (
    f"SELECT view, k, contact_status FROM (SELECT view, {utrim('sn')} AS k, contact_status, row_number() OVER "
    "(PARTITION BY view, " + utrim("sn") + " ORDER BY ordinal DESC) AS _r FROM lead_contacts) WHERE _r = 1")
_CARRIED = (
    f"SELECT v.*, CASE WHEN c.k IS NULL THEN '{rules.DEFAULT_CONTACT_STATUS}' ELSE coalesce(c.contact_status, '') "
    f"END AS contact_status FROM ({_VIEW_ROWS}) v LEFT JOIN ({_KEPT_CONTACTS}) c ON v.view = c.view AND "
    f"{utrim('v.sn')} = c.k")
CARRY_CONTACT_STATUS_SQL = f"SELECT view, sn, contact_status FROM ({_CARRIED})"
CONTACT_STATUS_SUMMARY_SQL = (f"SELECT view, contact_status, count(*) AS rows FROM ({_CARRIED}) "
                              "GROUP BY view, contact_status")
PUBLISH_LEAD_VIEWS_SQL = (f"SELECT view, contact_status, {MASTER_LIST}, domestic_target, duration_months "
                          f"FROM ({_CARRIED})")
_FETCHED_OK = (f"SELECT DISTINCT {numeric_key('sn')} AS sn_num FROM trial_snapshots WHERE NOT {_GARBAGE} "
               f"AND {numeric_key('sn')} IS NOT NULL")
RECONCILE_IDS_SQL = (f"SELECT m.sn_num, f.sn_num IS NOT NULL AS found FROM ({coverage.MISSING_IDS_SQL}) m "
                     f"LEFT JOIN ({_FETCHED_OK}) f USING (sn_num)")

REFERENCE_SQL = {
    "split_period": (split_period, SPLIT_PERIOD_SQL),
    "split_status_title": (split_status_title, SPLIT_STATUS_TITLE_SQL),
    "normalize_site_names": (normalize_site_names, NORMALIZE_SITE_NAMES_SQL),
    "flag_garbage_titles": (flag_garbage_titles, FLAG_GARBAGE_TITLES_SQL),
    "drop_dummy_rows": (drop_dummy_rows, DROP_DUMMY_ROWS_SQL),
    "clean_trial_snapshots": (clean_trial_snapshots, CLEAN_TRIAL_SNAPSHOTS_SQL),
    "cleaning_report": (cleaning_report, CLEANING_REPORT_SQL),
    "conform_master_layout": (conform_master_layout, CONFORM_MASTER_LAYOUT_SQL),
    "new_trials": (new_trials, NEW_TRIALS_SQL),
    "initial_master_load": (initial_master_load, INITIAL_MASTER_LOAD_SQL),
    "daily_master_update": (daily_master_update, DAILY_MASTER_UPDATE_SQL),
    "status_change_log": (status_change_log, STATUS_CHANGE_LOG_SQL),
    "carry_contact_status": (carry_contact_status, CARRY_CONTACT_STATUS_SQL),
    "contact_status_summary": (contact_status_summary, CONTACT_STATUS_SUMMARY_SQL),
    "publish_lead_views": (publish_lead_views, PUBLISH_LEAD_VIEWS_SQL),
    "reconcile_ids": (reconcile_ids, RECONCILE_IDS_SQL),
}
