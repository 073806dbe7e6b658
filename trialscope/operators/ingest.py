"""Keyed merges between crawled rows and the master table, and the lead views.

The master keeps one row per trial key in principle, but the store does not
enforce it, so every merge here picks rows with an explicit precedence
instead of relying on row order. Picks are aggregations
(``min_by``/``max_by`` over an ordering struct), which Spark runs with a
partial map-side step: a key's rows are reduced to one before the shuffle, so
a trial fetched many times, or a sponsor holding a large share of rows, never
piles up in one task.

"Stored order" of the master is the file and row position recorded at read
time (see ``sources.tables.with_stored_order``), which stays correct however
the scan is split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trialscope import rules
from trialscope.functions import is_blank, sn_as_int, ustrip
from trialscope.operators import screen
from trialscope.operators.clean import garbage_title_expr, title_without_status, to_master_layout
from trialscope.operators.coverage import missing_ids
from trialscope.schema import MASTER_COLUMNS, master_layout

ORDER_COLS = ["_file", "_row"]
FETCH_ORDER = ("fetched_at", "batch_id")


def trimmed_keys(master: DataFrame) -> DataFrame:
    """Distinct trimmed non-blank master keys (``sn``)."""
    return (master.select(ustrip(F.col("sn")).alias("sn"))
            .filter(~is_blank(F.col("sn"))).distinct())


def new_trials(batch: DataFrame, master: DataFrame) -> DataFrame:
    """Batch rows whose trimmed key is non-blank and absent from the master; repeats survive."""
    k = ustrip(F.col("sn"))
    tagged = batch.withColumn("_key", k).filter(~is_blank(F.col("_key")))
    # Known keys are looked up with the batch's keys as the build side (see
    # rows_to_append), so the master's keys are filtered where they are read.
    batch_keys = tagged.select(F.col("_key").alias("sn")).distinct()
    known = trimmed_keys(master).join(batch_keys, "sn", "left_semi").withColumnRenamed("sn", "_key")
    return tagged.join(known, "_key", "left_anti").drop("_key")


def first_batches(clean: DataFrame) -> DataFrame:
    """``sn, batch_id``: the batch in which each trimmed, non-blank key first has a clean row."""
    return clean.select(ustrip(F.col("sn")).alias("sn"), "batch_id").filter(F.col("sn") != "").groupBy("sn").agg(F.min("batch_id").alias("batch_id"))


def replayed_runs(batches: DataFrame, clean: DataFrame, master: DataFrame) -> DataFrame:
    """What each run finds and adds if the daily load runs once per crawl batch, in order.

    A key is added by the batch in which it first appears, unless the master
    had it before, so all runs follow from one pass. ``batches`` has the
    ``batch_id`` of every run. The running sum is over one row per run.
    """
    known = trimmed_keys(master)
    added = first_batches(clean).join(known, "sn", "left_anti").groupBy("batch_id").agg(F.count(F.lit(1)).alias("added"))
    processed = clean.groupBy("batch_id").agg(F.count(F.lit(1)).alias("processed"))
    runs = batches.select("batch_id").distinct().join(processed, "batch_id", "left").join(added, "batch_id", "left").na.fill(0)
    before = F.coalesce(F.sum("added").over(Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row: how many keys the master starts with.
    held = known.agg(F.count(F.lit(1)).alias("held"))
    return runs.crossJoin(F.broadcast(held)).select("batch_id", "processed", (F.col("held") + before).alias("existing"), "added")


def list_changes(before: DataFrame, after: DataFrame, master: DataFrame, contacts: DataFrame) -> DataFrame:
    """Which trials entered, left or stayed in each lead list between two publications, with their contact status.

    ``master`` is the newer one, with one row per trimmed key; ``contacts`` has
    the statuses known for each view and trial.
    """
    on = lambda lists, name: lists.select("view", ustrip(F.col("sn")).alias("sn")).distinct().withColumn(name, F.lit(True))
    change = F.when(F.col("old").isNull(), "entered").when(F.col("new").isNull(), "left").otherwise("stayed")
    both = on(before, "old").join(on(after, "new"), ["view", "sn"], "full").select("view", "sn", change.alias("change"))
    return carry_contact_status(both, contacts).join(master.select("sn", "status"), "sn", "left").select(
        "view", "sn", "change", "status", "contact_status")


#: Contact statuses that tell that somebody has been in touch about a trial.
CONTACTED = ["컨택중", "컨택종료", "계약진행중", "계약완료"]


def sponsor_queue(leads: DataFrame, scored: DataFrame) -> DataFrame:
    """Per sponsor with a premium trial nobody was contacted about, its most urgent such trial and how many there are.

    ``leads`` are the rows of all lead lists; ``scored`` are those of them in
    the premium list, with ``total_score_custom``. A trial counts as contacted
    if it is in any list.
    """
    trimmed = lambda rows: rows.withColumns({"sn": ustrip(F.col("sn")), "sponsor": ustrip(F.col("sponsor"))})
    leads, scored = trimmed(leads), trimmed(scored).filter(F.col("sponsor") != "")
    contacted = leads.filter(ustrip(F.col("contact_status")).isin(CONTACTED)).select("sn").distinct()
    number = sn_as_int(F.col("sn"))
    urgent = F.struct(-F.col("total_score_custom"), number.isNull(), number, "sn")
    pairs = scored.join(contacted, "sn", "left_anti").groupBy("sponsor", "sn").agg(F.min(urgent).alias("best"))
    open_ = pairs.groupBy("sponsor").agg(F.count(F.lit(1)).alias("open_trials"), F.min("best").alias("best"))
    reached = leads.join(contacted, "sn", "left_semi").select("sponsor", "sn").distinct().groupBy("sponsor").agg(F.count(F.lit(1)).alias("contacted_trials"))
    return open_.join(reached, "sponsor", "left").select(
        "sponsor", "open_trials", F.coalesce("contacted_trials", F.lit(0)).alias("contacted_trials"),
        F.col("best.sn").alias("top_sn"), (-F.col("best.col1")).alias("top_score"))


def _pick(df: DataFrame, key: str, order: list[str], latest: bool) -> DataFrame:
    """One row per ``key``: the smallest (or largest) by ``order``, then by all other columns."""
    row = F.struct(*order, *[c for c in df.columns if c not in order])
    return df.groupBy(key).agg((F.max if latest else F.min)(row).alias("_r")).select("_r.*").select(df.columns)


def latest_fetched_per_key(laid: DataFrame) -> DataFrame:
    """One row per key: latest ``fetched_at``, then largest ``batch_id``."""
    return _pick(laid, "sn", ["fetched_at", "batch_id"], latest=True)


def _site_columns(master: DataFrame) -> int:
    return sum(c.startswith("site_") for c in master.columns)


def master_rows_for_load(clean: DataFrame, sites: int = 5) -> DataFrame:
    """Clean rows in the master layout with a trimmed, non-blank key, crawl order columns kept."""
    laid = to_master_layout(clean, sites)
    keep = master_layout(sites) + [c for c in ("fetched_at", "batch_id") if c in laid.columns]
    return laid.select(*keep).filter(F.col("sn") != "")


def rows_to_append(clean: DataFrame, master: DataFrame, sites: int = 5, order: tuple[str, ...] = FETCH_ORDER) -> DataFrame:
    """Master rows to append: one per new key, the first clean row of it by ``order``."""
    # The master's keys are semi-joined with the increment's keys: that side is
    # the build side, which adaptive execution broadcasts when it measures it
    # small, so the master's keys are filtered where they are read. The known
    # keys, a narrow table, then take their rows out of the increment, and only
    # rows of new keys are reduced to one per key.
    laid = master_rows_for_load(clean, sites)
    known = trimmed_keys(master).join(laid.select("sn").distinct(), "sn", "left_semi")
    return _pick(laid.join(known, "sn", "left_anti"), "sn", list(order), latest=False).select(*master_layout(sites))


def first_stored_per_key(master: DataFrame) -> DataFrame:
    """Master rows with trimmed keys, repeated keys collapsed to the first in stored order.

    Needs the stored-order columns ``_file`` and ``_row``.
    """
    trimmed = master.withColumn("sn", ustrip(F.col("sn")))
    row = F.struct(*[F.col(c) for c in master.columns if c not in ORDER_COLS])
    order = F.struct(*[F.col(c) for c in ORDER_COLS])
    return trimmed.groupBy("sn").agg(F.min_by(row, order).alias("_r")).select("_r.*")


def merged_master(master: DataFrame) -> DataFrame:
    """The master with one row per trimmed key, the first in stored order, and nulls as empty text."""
    return _nulls_as_empty(first_stored_per_key(master))


def _nulls_as_empty(df: DataFrame) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in df.columns])


def upsert_refresh(master: DataFrame, clean: DataFrame) -> DataFrame:
    """Master with each key's freshest clean snapshot replacing its row.

    Fresh rows keep the master's ``views`` and ``registered_on`` where the key
    exists; keys without a fresh row keep their (first stored) master row.
    """
    current = first_stored_per_key(master)
    fresh = latest_fetched_per_key(master_rows_for_load(clean, _site_columns(master))).select(current.columns)
    # Both sides have one row per key and are dealt out by it, so one join
    # without another shuffle places all rows. Fresh values are never null.
    value = lambda c: [f"current.{c}", f"fresh.{c}"] if c in ("views", "registered_on") else [f"fresh.{c}", f"current.{c}"]
    both = current.alias("current").join(fresh.alias("fresh"), "sn", "full")
    return _nulls_as_empty(both.select("sn", *[F.coalesce(*value(c)).alias(c) for c in current.columns if c != "sn"]))


def requested_ids(master: DataFrame) -> DataFrame:
    """IDs missing inside each year's key range: the backfill request list."""
    return missing_ids(master).select("sn_num")


def reconcile_ids(requested: DataFrame, fetched: DataFrame) -> DataFrame:
    """Each requested ID with ``found``: a fetched row with that key and a real title exists."""
    good = (fetched.filter(~garbage_title_expr(title_without_status(F.col("title")), phrase_text=F.col("title")))
            .select(sn_as_int(F.col("sn")).alias("sn_num"))
            .filter(F.col("sn_num").isNotNull()).distinct()
            .withColumn("found", F.lit(True)))
    return (requested.join(good, "sn_num", "left")
            .select("sn_num", F.coalesce(F.col("found"), F.lit(False)).alias("found")))


def found_rows(clean: DataFrame, master: DataFrame, requested: DataFrame, sites: int = 5) -> DataFrame:
    """Master rows to add for requested keys: the first fetched clean row of each that the master lacks."""
    # The request list has one row per ID, so the semi join cannot fan out;
    # filtering first leaves only requested keys for the pick.
    wanted = clean.withColumn("sn_num", sn_as_int(F.col("sn"))).join(requested, "sn_num", "left_semi").drop("sn_num")
    return rows_to_append(wanted, master, sites)


def backfill(master: DataFrame, clean: DataFrame, requested: DataFrame) -> DataFrame:
    """Master plus the first fetched clean row of each requested key; existing rows always win."""
    current = first_stored_per_key(master)
    return _nulls_as_empty(current.unionByName(found_rows(clean, master, requested, _site_columns(master))))


def union_snapshots(dfs: list[DataFrame]) -> DataFrame:
    """Bag union aligned by column name; a column absent from an input is NULL there.

    Each input's position in the list becomes ``source_rank``, so later
    merges can prefer earlier sources.
    """
    ranked = [d.withColumn("source_rank", F.lit(i)) for i, d in enumerate(dfs)]
    out = ranked[0]
    for d in ranked[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def merge_keep_first(dfs: list[DataFrame], key: str = "sn") -> DataFrame:
    """Bag union by column name, then one row per key from the earliest source, earliest row.

    Each input needs an ``ordinal`` (row position); sources rank in list order.
    Missing keys (NULL) collapse to one row.
    """
    allrows = union_snapshots(dfs)
    cols = list(allrows.columns)
    row = F.struct(*[F.col(c) for c in cols])
    order = F.struct(F.col("source_rank"), F.col("ordinal"))
    return allrows.groupBy(key).agg(F.min_by(row, order).alias("_r")).select("_r.*")


# ---------------------------------------------------------------- views


def latest_contacts(contacts: DataFrame) -> DataFrame:
    """Per view and trimmed key, the hand-kept status of the row with the largest ordinal."""
    return (contacts.withColumn("sn", ustrip(F.col("sn")))
            .groupBy("view", "sn")
            .agg(F.max_by(F.struct(F.col("contact_status").alias("s")), F.col("ordinal")).alias("_c"))
            .select("view", "sn", F.col("_c.s").alias("carried"), F.lit(True).alias("_matched")))


def view_rows(master: DataFrame, min_domestic: int = rules.MIN_DOMESTIC,
              min_months: int = rules.MIN_MONTHS) -> DataFrame:
    """Active master rows labelled with every lead view they belong to.

    A row is in ``premium`` when it passes the premium screens and in
    ``recruiting`` or ``approved`` by status, so one scan feeds all views
    through an ``explode`` of the view labels; premium rows carry the two
    derived columns.
    """
    active = screen.active_trials(master)
    prem = screen.premium_condition(min_domestic, min_months)
    status_view = (F.when(F.col("status") == rules.RECRUITING, F.lit("recruiting"))
                   .when(F.col("status") == rules.APPROVED, F.lit("approved")))
    labels = F.array_compact(F.array(F.when(prem, F.lit("premium")), status_view))
    out = active.withColumn("view", F.explode(labels))
    is_prem = F.col("view") == "premium"
    return out.withColumns({
        "domestic_target": F.when(is_prem, screen.domestic_target_expr()),
        "duration_months": F.when(is_prem, screen.duration_months_expr()),
    })


def all_contacts(edited: DataFrame, kept: DataFrame | None) -> DataFrame:
    """Contact statuses to publish with: the hand-edited rows, and what was ``kept`` of trials that these no longer list."""
    if kept is None:
        return edited
    return edited.unionByName(kept.select("view", "sn", "contact_status", F.lit(-2**63).cast("long").alias("ordinal")))


def carry_contact_status(views: DataFrame, contacts: DataFrame) -> DataFrame:
    """View rows with the status kept for the same view and trimmed key.

    The contacts side is one row per (view, key), so the join cannot fan out.
    Unmatched rows start at the default status; a matched NULL becomes "".
    """
    kept = latest_contacts(contacts)
    joined = (views.withColumn("_key", ustrip(F.col("sn")))
              .join(kept.withColumnRenamed("sn", "_key"), ["view", "_key"], "left"))
    status = (F.when(F.col("_matched").isNull(), F.lit(rules.DEFAULT_CONTACT_STATUS))
              .otherwise(F.coalesce(F.col("carried"), F.lit(""))))
    return joined.withColumn("contact_status", status).drop("_key", "carried", "_matched")


LEAD_COLUMNS = ["view", "contact_status"] + MASTER_COLUMNS + ["domestic_target", "duration_months"]


def lead_views(master: DataFrame, contacts: DataFrame) -> DataFrame:
    """All three lead views in one frame, contact status carried per view."""
    return carry_contact_status(view_rows(master), contacts).select(*LEAD_COLUMNS)


# ----------------------------------------------------------- crawl history


def latest_status(clean: DataFrame) -> DataFrame:
    """Per trimmed key, the status of its latest clean snapshot and when it was fetched."""
    rows = (clean.withColumn("sn", ustrip(F.col("sn"))).filter(F.col("sn") != "")
            .select("sn", "fetched_at", "batch_id", "status"))
    order = F.struct("fetched_at", "batch_id", "status")
    return (rows.groupBy("sn")
            .agg(F.max_by(F.struct("status", "fetched_at"), order).alias("_l"))
            .select("sn", F.col("_l.status").alias("latest_status"),
                    F.col("_l.fetched_at").alias("latest_fetched_at")))


def stale_master_status(master: DataFrame, clean: DataFrame) -> DataFrame:
    """Master keys whose first stored status (trimmed) differs from the latest crawl's status."""
    current = (first_stored_per_key(master).filter(F.col("sn") != "")
               .select("sn", ustrip(F.coalesce(F.col("status"), F.lit(""))).alias("master_status")))
    return (current.join(latest_status(clean), "sn")
            .filter(F.col("master_status") != F.col("latest_status"))
            .select("sn", "master_status", "latest_status", "latest_fetched_at"))


def status_changes(clean: DataFrame) -> DataFrame:
    """First snapshot of each trial and every later one whose status changed.

    Order per trial is ``fetched_at``, then ``batch_id``. The previous status
    is found in two bounded steps so that no single trial, however often it
    is fetched, lands in one window partition: a ``lag`` within each trial's
    day of fetches, and for the first fetch of a day the last status of the
    trial's previous day, taken from a table of one row per trial and day.
    """
    rows = (clean.select(ustrip(F.col("sn")).alias("sn"), "fetched_at", "batch_id", "status")
            .distinct()
            .withColumn("_day", F.date_trunc("day", F.col("fetched_at"))))
    order = ["fetched_at", "batch_id", "status"]
    in_day = Window.partitionBy("sn", "_day").orderBy(*order)
    ranked = rows.withColumns({"_prev": F.lag("status").over(in_day),
                               "_first_of_day": F.row_number().over(in_day) == 1})
    days = (rows.groupBy("sn", "_day")
            .agg(F.max_by(F.col("status"), F.struct(*order)).alias("_last")))
    by_day = Window.partitionBy("sn").orderBy("_day")
    days = days.select("sn", "_day", F.lag("_last").over(by_day).alias("_prev_day"))
    joined = ranked.join(days, ["sn", "_day"])
    previous = F.when(F.col("_first_of_day"), F.col("_prev_day")).otherwise(F.col("_prev"))
    return (joined.withColumn("previous_status", previous)
            .filter(F.col("previous_status").isNull() | (F.col("previous_status") != F.col("status")))
            .select("sn", "fetched_at", "batch_id", "previous_status", "status"))
