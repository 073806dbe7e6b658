"""Cleaning of crawled trial rows into the clean trial table.

The chain is: split the period into months, move the status word out of the
title, shorten site names, drop contacts and crawl time, then drop dummy rows.
All steps are column expressions in one narrow stage, so cleaning never
shuffles and scales with the number of input partitions.

Cleaning is not idempotent: a second pass finds no status prefix in an
already stripped title and blanks the status. Jobs therefore clean each
crawled row exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialscope import rules
from trialscope.functions import WS_CLASS, as_text, is_blank, ustrip
from trialscope.functions.periods import with_months
from trialscope.schema import MASTER_COLUMNS, master_layout

# Status prefix of a crawled title: optional bracket, status word, optional
# closing bracket and separator, with any white space around them.
STATUS_PREFIX = (
    rf"^{WS_CLASS}*[\[(【]?{WS_CLASS}*(" + "|".join(rules.STATUS_WORDS)
    + rf"){WS_CLASS}*[\])】]?{WS_CLASS}*[-–:·•]?{WS_CLASS}*"
)

CLEAN_COLUMNS: list[str] = (
    ["sn", "batch_id", "status", "title", "sponsor", "location", "disease_group", "disease",
     "phase", "period", "start_month", "end_month", "sex", "age", "target", "approved_on",
     "modified_on", "inquiry", "sites", "extras"]
)


def status_from_title(title: Column) -> Column:
    """The status word a title starts with, or "" (also for a NULL title)."""
    return F.coalesce(F.regexp_extract(ustrip(title), STATUS_PREFIX, 1), F.lit(""))


def title_without_status(title: Column) -> Column:
    """The title with its status prefix removed and trimmed; NULL stays NULL."""
    return ustrip(F.regexp_replace(ustrip(title), STATUS_PREFIX, ""))


def split_status_title(df: DataFrame) -> DataFrame:
    """Move a leading status word out of ``title`` into ``status`` (overwriting it)."""
    return df.withColumns({"status": status_from_title(F.col("title")),
                           "title": title_without_status(F.col("title"))})


def split_period(df: DataFrame, iso_ranges: bool = False) -> DataFrame:
    """Add ``start_month`` and ``end_month`` parsed from ``period`` (see ``with_months``)."""
    return with_months(df, iso_ranges=iso_ranges)


def _site_text(name: Column) -> Column:
    return F.regexp_replace(ustrip(name), "^[\"' ]+|[\"' ]+$", "")


def _site_parts(t: Column) -> Column:
    return F.struct(t.alias("text"), F.regexp_extract(t, "([^\n]+?병원)", 1).alias("hospital"), F.regexp_extract(t, "([^\n]+?의원)", 1).alias("clinic"))


def _shortened(parts: Column) -> Column:
    return (F.when(parts["text"].isNull() | (parts["text"] == ""), parts["text"])
            .when(parts["hospital"] != "", ustrip(parts["hospital"]))
            .when(parts["clinic"] != "", ustrip(parts["clinic"]))
            .otherwise(ustrip(F.substring_index(parts["text"], ",", 1))))


def site_name(name: Column) -> Column:
    """Shorten a site name to the hospital (병원) or clinic (의원) name.

    Strips white space and quotes, then keeps the shortest prefix ending in
    병원, else in 의원, else the text before the first comma.
    """
    return _shortened(_site_parts(_site_text(name)))


def site_names(sites: Column) -> Column:
    """The shortened names of a list of sites; each step is computed once for a site and read by the next."""
    texts = F.transform(sites, lambda s: _site_text(s["name"]))
    return F.transform(F.transform(texts, _site_parts), _shortened)


def normalize_sites(df: DataFrame) -> DataFrame:
    """Replace the site structs with their shortened names, in order."""
    return df.withColumn("sites", site_names(F.col("sites")))


def garbage_title_expr(title: Column, phrases: list[str] | None = None,
                       replace_commas: bool = False, phrase_text: Column | None = None) -> Column:
    """True for a blank, navigation-like (2+ phrases) or over-long title.

    ``phrase_text`` is the text searched for phrases when it differs from
    ``title`` only in ways that cannot change containment (for example the
    raw title before its status prefix is cut: no phrase can overlap that
    prefix), which spares re-evaluating the cleaned title per phrase.
    """
    phrases = rules.GARBAGE_PHRASES if phrases is None else phrases
    t = title
    if replace_commas:
        t = F.regexp_replace(t, ",", " ")
    t = ustrip(t)
    search = t if phrase_text is None else F.coalesce(phrase_text, F.lit(""))
    hits = sum((F.when(search.contains(p), 1).otherwise(0) for p in phrases), F.lit(0))
    return (F.coalesce(t == "", F.lit(True)) | (hits >= 2)
            | F.coalesce(F.length(t) > rules.MAX_TITLE_CHARS, F.lit(False)))


def flag_garbage_titles(df: DataFrame) -> DataFrame:
    """Flag rows whose status-stripped title is blank, navigation text or too long."""
    return df.withColumn("garbage", garbage_title_expr(title_without_status(F.col("title")),
                                                       phrase_text=F.col("title")))


def dummy_row_expr(title_clean: Column, raw_title: Column | None = None) -> Column:
    """A crawled row that holds no real trial.

    Garbage title, or sponsor, phase and approval date all blank. The third
    rule (at most three filled cells) cannot fire on a cleaned row: key, batch
    and both month columns always count as filled, as the month columns hold
    a placeholder even when unparsed.
    """
    core_blank = is_blank("sponsor") & is_blank("phase") & is_blank("approved_on")
    return garbage_title_expr(title_clean, phrase_text=raw_title) | core_blank


def drop_dummy_rows(df: DataFrame) -> DataFrame:
    """Keep crawled rows that hold a trial, with the status-stripped title."""
    return (df.filter(~dummy_row_expr(title_without_status(F.col("title")), F.col("title")))
            .withColumn("title", title_without_status(F.col("title"))))


def clean_trials(raw: DataFrame) -> DataFrame:
    """Clean crawled rows: months, status, site names, no contacts, no dummies.

    Nothing is deduplicated; repeated rows stay repeated.
    """
    derived = {
        "status": status_from_title(F.col("title")),
        "title": title_without_status(F.col("title")),
        "sites": site_names(F.col("sites")),
    }
    cols = [derived[c].alias(c) if c in derived else F.col(c)
            for c in CLEAN_COLUMNS if c not in ("start_month", "end_month")]
    # The crawl time stays as a trailing column so jobs can order snapshots;
    # clean_output drops it for the published table. Pages and exported files
    # also tell views and registration date, which pass through to the master.
    carried = [c for c in ("fetched_at", "views", "registered_on") if c in raw.columns]
    cols += [F.col(c) for c in carried]
    keep = ~dummy_row_expr(title_without_status(F.col("title")), F.col("title"))
    with_period = with_months(raw.filter(keep).select(*cols))
    return with_period.select(*CLEAN_COLUMNS, *carried)


def clean_output(clean: DataFrame) -> DataFrame:
    """The clean table as published: crawl time dropped."""
    return clean.select(*CLEAN_COLUMNS)


def cleaning_report(raw: DataFrame) -> DataFrame:
    """Rows in and out, dummy rows removed and site columns dropped, in one pass."""
    title = title_without_status(F.col("title"))
    return report_figures(raw.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~dummy_row_expr(title, F.col("title"))).alias("rows_out"),
        F.max(F.size("sites")).alias("most_sites")))


def report_figures(counts: DataFrame) -> DataFrame:
    """The cleaning report from its counts: ``rows_in``, ``rows_out`` and ``most_sites`` of a row."""
    return (counts.select(
        "rows_in", "rows_out",
        (F.col("rows_in") - F.col("rows_out")).alias("dummy_rows_removed"),
        F.least(F.coalesce(F.col("most_sites"), F.lit(0)), F.lit(rules.MAX_SITES))
        .cast("int").alias("max_sites"))
        .withColumn("site_columns_dropped", (F.col("max_sites") * 2 + 1).cast("int")))


def to_master_layout(clean: DataFrame, sites: int = 5) -> DataFrame:
    """Clean rows in the all-string master layout, placed by name.

    The key is trimmed, the first ``sites`` site names fill ``site_1`` ...
    (5 for the daily master, 30 for the full load), and every NULL becomes
    "". Extra columns of the input (such as ``fetched_at`` or ``batch_id``)
    are kept after the layout so callers can order rows before dropping them.
    """
    layout = master_layout(sites)
    cols = []
    for c in layout:
        if c == "sn":
            e = as_text(ustrip(F.col("sn")))
        elif c.startswith("site_"):
            e = as_text(F.get(F.col("sites"), int(c.split("_")[1]) - 1))
        elif c in clean.columns:
            e = as_text(F.col(c).cast("string"))
        else:
            e = F.lit("")
        cols.append(e.alias(c))
    extra = [c for c in clean.columns if c not in layout and c not in ("sites", "extras")]
    return clean.select(*cols, *extra)


# The brief layout: key, title, sponsor, phase and status only.
BRIEF_COLUMNS = ["sn", "title", "sponsor", "phase", "status"]


def conform_schema(clean: DataFrame, layout: str = "daily") -> DataFrame:
    """Clean rows in a named layout: ``daily`` (24 columns), ``full`` (49) or ``brief`` (5)."""
    if layout == "daily":
        return to_master_layout(clean, 5).select(*master_layout(5))
    if layout == "full":
        return to_master_layout(clean, 30).select(*master_layout(30))
    if layout == "brief":
        return to_master_layout(clean, 0).select(*BRIEF_COLUMNS)
    raise ValueError(f"unknown layout {layout!r}")


def conform_master_layout(clean: DataFrame) -> DataFrame:
    """Clean rows projected into the 24-column master layout."""
    return to_master_layout(clean).select(*MASTER_COLUMNS)
