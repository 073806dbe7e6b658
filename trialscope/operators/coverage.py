"""Completeness of the master's key sequence and of the crawl that feeds it.

Trial keys are ``year * 100000 + sequence`` with the sequence restarting each
year, so a key year holds at most 99,999 keys. Every sequence operator here
partitions by that year (``sn_num div 100000``): a window partition is
bounded by the registry's numbering no matter how large the table grows, and
the years themselves are a small table (one row per year) that the ordered
cross-year steps work on.

Crawl planning produces ID ranges, not data, so ranges are cut into chunks
and spread over partitions before they are expanded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope import rules
from trialscope.functions import is_blank, sn_as_int, ustrip

GAP_COLUMNS = ["gap_start", "gap_end", "missing_count"]
# IDs per generated chunk when a planned range is expanded on executors.
RANGE_CHUNK = 10000


def _bucket(c: Column) -> Column:
    return F.floor(c / F.lit(rules.SEQ_PER_YEAR)).cast("bigint")


def key_year(c: Column) -> Column:
    """Key year: the first four digits of the key."""
    return F.substring(c.cast("string"), 1, 4).cast("int")


def numeric_keys(master: DataFrame) -> DataFrame:
    """``sn_num``: trimmed all-digit keys as integers, repeats kept, other keys ignored."""
    return (master.select(sn_as_int(F.col("sn")).alias("sn_num"))
            .filter(F.col("sn_num").isNotNull()))


def distinct_keys(df: DataFrame, key: str = "sn") -> DataFrame:
    """Distinct trimmed non-blank keys; an input without the key column gives no rows."""
    if key not in df.columns:
        return df.sparkSession.createDataFrame([], "sn string")
    k = ustrip(F.col(key))
    return df.select(k.alias("sn")).filter(~is_blank(F.col("sn"))).distinct()


def high_water_mark(master: DataFrame, buffer: int = rules.RESUME_BUFFER) -> DataFrame:
    """The largest numeric key and ``since = max(0, largest - buffer)``; NULLs with no key."""
    m = numeric_keys(master).agg(F.max("sn_num").alias("max_sn"))
    return m.select("max_sn", F.when(F.col("max_sn").isNotNull(),
                                     F.greatest(F.lit(0), F.col("max_sn") - buffer)).cast("bigint").alias("since"))


def _gap_cols(prev: Column, cur: Column) -> list[Column]:
    return [(prev + 1).alias("gap_start"), (cur - 1).alias("gap_end"),
            (cur - prev - 1).alias("missing_count")]


def id_gaps(master: DataFrame) -> DataFrame:
    """Every gap between neighbouring sorted keys, across year boundaries too.

    Repeated keys make no gap, so keys are deduplicated first. Gaps inside a
    year come from a ``lag`` partitioned by key year; gaps between years
    come from the per-year minimum and maximum, a table of one row per year.
    """
    keys = numeric_keys(master).distinct().withColumn("bucket", _bucket(F.col("sn_num")))
    w = Window.partitionBy("bucket").orderBy("sn_num")
    prev = F.lag("sn_num").over(w)
    inner = (keys.withColumn("prev", prev)
             .filter(F.col("sn_num") - F.col("prev") > 1)
             .select(*_gap_cols(F.col("prev"), F.col("sn_num"))))
    edges = keys.groupBy("bucket").agg(F.min("sn_num").alias("lo"), F.max("sn_num").alias("hi"))
    yw = Window.orderBy("bucket")
    across = (edges.withColumn("prev_hi", F.lag("hi").over(yw))
              .filter(F.col("lo") - F.col("prev_hi") > 1)
              .select(*_gap_cols(F.col("prev_hi"), F.col("lo"))))
    return inner.unionByName(across)


def largest_gaps(gaps: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` widest gaps, ties by start; ``rank`` from 1."""
    top = gaps.orderBy(F.col("missing_count").desc(), F.col("gap_start").asc()).limit(k)
    w = Window.orderBy(F.col("missing_count").desc(), F.col("gap_start").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *GAP_COLUMNS)


def gap_summary(master: DataFrame) -> DataFrame:
    """Keys held (repeats counted), range, number of gaps and IDs missing."""
    # Keys and gaps go through one aggregation as a tagged union, one pass.
    keys = numeric_keys(master).select("sn_num", F.lit(None).cast("bigint").alias("missing_count"))
    gaps = id_gaps(master).select(F.lit(None).cast("bigint").alias("sn_num"), "missing_count")
    both = keys.unionByName(gaps)
    return both.agg(
        F.count("sn_num").alias("key_count"), F.min("sn_num").alias("min_key"), F.max("sn_num").alias("max_key"),
        F.count("missing_count").alias("gap_count"),
        F.coalesce(F.sum("missing_count"), F.lit(0)).cast("bigint").alias("missing_total"))


def _year_gaps(master: DataFrame) -> DataFrame:
    # Repeated keys make no gap, so distinct keys give the same gaps and bound
    # each year's window partition by the 99,999 keys a year can hold.
    keys = numeric_keys(master).distinct().withColumn("year", key_year(F.col("sn_num")))
    w = Window.partitionBy("year").orderBy("sn_num")
    return (keys.withColumn("prev", F.lag("sn_num").over(w))
            .filter(F.col("sn_num") - F.col("prev") > 1)
            .select("year", *_gap_cols(F.col("prev"), F.col("sn_num"))))


def year_coverage(master: DataFrame, first: int = 5) -> DataFrame:
    """Per key year: keys held (repeats counted) against the key range, and the first gaps.

    ``missing = expected - key_count`` so repeats make it smaller. The first
    ``first`` gaps are the ones with the smallest start.
    """
    keys = numeric_keys(master).withColumn("year", key_year(F.col("sn_num")))
    per_year = keys.groupBy("year").agg(F.count(F.lit(1)).alias("key_count"),
                                        F.min("sn_num").alias("min_key"), F.max("sn_num").alias("max_key"))
    gaps = _year_gaps(master)
    gw = Window.partitionBy("year").orderBy("gap_start")
    firsts = (gaps.withColumn("pos", F.row_number().over(gw))
              .groupBy("year")
              .agg(F.count(F.lit(1)).alias("gap_count"),
                   F.array_sort(F.collect_list(F.when(F.col("pos") <= first,
                                                      F.struct(*GAP_COLUMNS)))).alias("first_gaps")))
    expected = F.col("max_key") - F.col("min_key") + 1
    return (per_year.join(firsts, "year", "left")
            .select("year", "key_count", "min_key", "max_key", expected.alias("expected"),
                    (expected - F.col("key_count")).alias("missing"),
                    F.coalesce(F.col("gap_count"), F.lit(0)).cast("bigint").alias("gap_count"),
                    F.coalesce(F.col("first_gaps"),
                               F.array().cast("array<struct<gap_start:bigint,gap_end:bigint,missing_count:bigint>>"))
                    .alias("first_gaps")))


def missing_ids(master: DataFrame) -> DataFrame:
    """One row per ID missing strictly inside a year's observed key range."""
    gaps = _year_gaps(master).select(F.col("gap_start").alias("lo"), F.col("gap_end").alias("hi"), "year")
    return expand_ranges(gaps, keep=["year"])


def key_order(stored_order: list[str] | None = None) -> list[Column]:
    """Sort order by trial key: trimmed all-digit keys by value first, other keys by text after.

    ``stored_order`` names columns that keep rows with equal keys in stored order.
    """
    num = sn_as_int(F.col("sn"))
    return ([num.isNull().asc(), num.asc(), F.when(num.isNull(), F.col("sn")).asc()]
            + [F.col(c).asc() for c in (stored_order or [])])


def sort_by_key(df: DataFrame, stored_order: list[str] | None = None) -> DataFrame:
    """``df`` sorted by trial key (a range-partitioned global sort; use it where order is the output)."""
    return df.orderBy(*key_order(stored_order))


def latest_keys(master: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest distinct numeric keys, ``position`` 1 the smallest of them."""
    top = numeric_keys(master).distinct().orderBy(F.col("sn_num").desc()).limit(k)
    return top.select(F.row_number().over(Window.orderBy("sn_num")).cast("int").alias("position"), "sn_num")


def duplicate_master_keys(master: DataFrame) -> DataFrame:
    """Trimmed keys held by more than one row, with copies and distinct row versions."""
    key = ustrip(F.col("sn"))
    rows = master.withColumn("sn", key).filter(~is_blank(F.col("sn")))
    # Only the keys are shuffled to find the repeated ones; whole rows are compared for those alone.
    repeated = rows.groupBy("sn").agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    whole = F.struct(*[F.col(c) for c in master.columns])
    return (rows.join(repeated.select("sn"), "sn", "left_semi").groupBy("sn")
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(whole).alias("distinct_rows")))


# ------------------------------------------------------------ crawl planning


def detail_url(sn_num: Column, base_url: str = rules.DETAIL_URL) -> Column:
    """Detail page URL of an ID, with runs of slashes in the path made one."""
    return F.regexp_replace(F.concat(F.lit(base_url), sn_num.cast("string")), "(?<![:/])/{2,}", "/")


def expand_ranges(ranges: DataFrame, chunk: int = RANGE_CHUNK, keep: list[str] | None = None) -> DataFrame:
    """Expand ``(lo, hi)`` ID ranges into one row per ID with the columns ``keep``, spread over partitions.

    Each range is first cut into chunks of ``chunk`` IDs; the chunks are
    repartitioned so that expansion runs on many executors instead of the
    one task that holds a small ranges table.
    """
    starts = ranges.select(F.explode(F.sequence(F.col("lo"), F.col("hi"), F.lit(chunk).cast("bigint")))
                           .alias("c_lo"), "hi", *(keep or []))
    chunks = starts.select(*(keep or []), "c_lo", F.least(F.col("c_lo") + (chunk - 1), F.col("hi")).alias("c_hi"))
    parts = max(1, chunks.sparkSession.sparkContext.defaultParallelism)
    return (chunks.repartition(parts, "c_lo")
            .select(F.explode(F.sequence(F.col("c_lo"), F.col("c_hi"))).alias("sn_num"), *(keep or [])))


def fetch_frontier_since(master: DataFrame, last_year: int = 2025,
                         base_url: str = rules.DETAIL_URL) -> DataFrame:
    """IDs the next incremental crawl requests: after ``since`` to the end of its year, then later years.

    ``since`` is the high-water mark minus the overlap buffer, so the last
    few known IDs are read again on purpose. No numeric key gives no rows.
    """
    hw = high_water_mark(master).filter(F.col("since").isNotNull())
    y = key_year(F.col("since"))
    first = hw.select((F.col("since") + 1).alias("lo"),
                      (y.cast("bigint") * rules.SEQ_PER_YEAR + rules.SEQ_MAX).alias("hi"))
    later = (hw.select(F.explode(F.sequence(y + 1, F.greatest(F.lit(last_year), y + 1))).alias("yr"), y.alias("y"))
             .filter((F.col("yr") > F.col("y")) & (F.col("yr") <= last_year))
             .select((F.col("yr").cast("bigint") * rules.SEQ_PER_YEAR + 1).alias("lo"),
                     (F.col("yr").cast("bigint") * rules.SEQ_PER_YEAR + rules.SEQ_MAX).alias("hi")))
    ids = expand_ranges(first.unionByName(later).filter(F.col("lo") <= F.col("hi")))
    return ids.select("sn_num", detail_url(F.col("sn_num"), base_url).alias("url"))


def full_crawl_frontier(spark: SparkSession, master: DataFrame, years: list[int],
                        refresh_years: list[int] | None = None,
                        base_url: str = rules.DETAIL_URL) -> DataFrame:
    """IDs a full crawl of ``years`` requests: all sequences, minus known keys of years not refreshed."""
    refresh = list(refresh_years or [])
    ranges = spark.createDataFrame([(y * rules.SEQ_PER_YEAR + 1, y * rules.SEQ_PER_YEAR + rules.SEQ_MAX)
                                    for y in years], "lo bigint, hi bigint")
    ids = expand_ranges(ranges)
    skip_years = [y for y in years if y not in refresh]
    if skip_years:
        known = (numeric_keys(master)
                 .filter(_bucket(F.col("sn_num")).isin(*skip_years))
                 .distinct())
        ids = ids.join(known, "sn_num", "left_anti")
    return ids.select("sn_num", detail_url(F.col("sn_num"), base_url).alias("url"))


# ------------------------------------------------------------ fetch log


def fetch_outcomes(log: DataFrame) -> DataFrame:
    """Hit, miss and skip counts per key year with running totals; identical rows once."""
    per_year = (log.distinct()
                .groupBy(key_year(F.col("sn_num")).alias("year"))
                .agg(F.count_if(F.col("outcome") == "hit").alias("hits"),
                     F.count_if(F.col("outcome") == "miss").alias("misses"),
                     F.count_if(F.col("outcome") == "skip").alias("skips")))
    return running_totals(per_year)


def running_totals(per_year: DataFrame) -> DataFrame:
    """Add cumulative hits, misses and skips over ascending years (one row per year)."""
    w = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_year.select("year", "hits", "misses", "skips",
                           F.sum("hits").over(w).cast("bigint").alias("cum_hits"),
                           F.sum("misses").over(w).cast("bigint").alias("cum_misses"),
                           F.sum("skips").over(w).cast("bigint").alias("cum_skips"))


def miss_run_cutoff(log: DataFrame, daily_run: int = rules.DAILY_MISS_RUN,
                    full_run: int = rules.FULL_MISS_RUN, most_hits: int | None = None) -> DataFrame:
    """Hits each logged crawl fetched before its stop rule fired.

    Per run and ID the outcome is hit if any attempt hit, else miss if any
    missed, else skip. Daily runs stop at the ID completing ``daily_run``
    consecutive misses; full runs apply ``full_run`` per key year; backfill
    runs never stop. Skips neither extend nor reset a run. With ``most_hits``
    a daily run also stops once it has fetched so many hits.

    Every ordered step works on one run's IDs of one key year (at most
    99,999), however large a single run is. Within a year the current miss
    run is the misses so far minus the misses seen at the last hit (running
    sums over one window). A daily run continues across years, so each
    year's first IDs also carry the misses that ended the years before it;
    that carry comes from a table of one row per run and year.
    """
    per_id = (log.groupBy("run_id", "mode", "sn_num")
              .agg(F.max(F.col("outcome") == "hit").alias("hit"),
                   F.max(F.col("outcome") == "miss").alias("miss")))
    # Runs without a stop rule keep every hit; only the others need the ordered scan.
    unbounded = per_id.filter(~F.col("mode").isin("daily", "full") & F.col("hit")).select("run_id", "sn_num", "mode")
    ids = (per_id.filter(F.col("mode").isin("daily", "full"))
           .withColumns({"seg": key_year(F.col("sn_num")),
                         "is_miss": (~F.col("hit") & F.col("miss")).cast("int")}))
    segment = ["run_id", "mode", "seg"]
    w = Window.partitionBy(*segment).orderBy("sn_num").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    runs = ids.withColumn("misses", F.sum("is_miss").over(w))
    runs = runs.withColumn("at_hit", F.max(F.when(F.col("hit"), F.col("misses"))).over(w))

    # One row per run and year: misses in the year, and the misses after its last hit.
    segs = runs.groupBy(*segment).agg(
        F.max("misses").alias("total"),
        F.max(F.when(F.col("hit"), F.col("misses"))).alias("last_hit_misses"))
    segs = segs.withColumn("trailing", F.col("total") - F.coalesce(F.col("last_hit_misses"), F.lit(0)))
    before = (Window.partitionBy("run_id", "mode").orderBy("seg")
              .rowsBetween(Window.unboundedPreceding, -1))
    seen_before = F.coalesce(F.sum("total").over(before), F.lit(0))
    last_hit = F.last(F.when(F.col("last_hit_misses").isNotNull(),
                             F.struct(F.sum("total").over(Window.partitionBy("run_id", "mode").orderBy("seg")
                                                          .rowsBetween(Window.unboundedPreceding,
                                                                       Window.currentRow)).alias("upto"),
                                      F.col("trailing").alias("trailing"))), ignorenulls=True).over(before)
    segs = segs.withColumns({"_seen": seen_before, "_last": last_hit})
    carry = F.coalesce(F.col("_last.trailing") + (F.col("_seen") - F.col("_last.upto")), F.col("_seen"))
    segs = segs.select(*segment, F.when(F.col("mode") == "daily", carry).otherwise(F.lit(0)).alias("carry"))

    local = F.col("misses") - F.coalesce(F.col("at_hit"), F.lit(0))
    run_len = local + F.when(F.col("at_hit").isNull(), F.col("carry")).otherwise(F.lit(0))
    k = F.when(F.col("mode") == "daily", F.lit(daily_run)).otherwise(F.lit(full_run))
    with_len = runs.join(segs, segment).withColumn("run_len", run_len)
    seg_stop = (with_len.filter((F.col("is_miss") == 1) & (F.col("run_len") >= k))
                .groupBy(*segment).agg(F.min("sn_num").alias("seg_stop")))
    # A daily run stops once for the whole run; a full run stops per year.
    run_stop = (seg_stop.filter(F.col("mode") == "daily").groupBy("run_id", "mode")
                .agg(F.min("seg_stop").alias("run_stop")))
    stopped = (with_len.filter(F.col("hit"))
               .join(seg_stop, segment, "left")
               .join(run_stop, ["run_id", "mode"], "left")
               .withColumn("stop", F.when(F.col("mode") == "daily", F.col("run_stop")).otherwise(F.col("seg_stop")))
               .filter(F.col("stop").isNull() | (F.col("sn_num") < F.col("stop")))
               .select("run_id", "sn_num", "mode"))
    if most_hits is not None:
        # The bound on the rank lets each task send on that many rows of a run at most.
        rank = F.row_number().over(Window.partitionBy("run_id").orderBy("sn_num"))
        daily = stopped.filter(F.col("mode") == "daily").withColumn("_rank", rank)
        stopped = daily.filter(F.col("_rank") <= most_hits).drop("_rank").unionByName(
            stopped.filter(F.col("mode") == "full"))
    return stopped.unionByName(unbounded)


def daily_crawl_stops(log: DataFrame, most_hits: int | None = 2, max_misses: int = rules.DAILY_MISS_RUN) -> DataFrame:
    """Where and why each daily crawl stops: at its ``most_hits``-th hit or after ``max_misses`` misses in a row.

    Several attempts at one ID count as one: a hit if any hit, else a miss if
    any missed. Skipped IDs neither extend nor end a run of misses. After that
    reduction a run holds at most the 99,999 IDs of each key year, whatever
    the log holds.
    """
    ids = log.filter(F.col("mode") == "daily").groupBy("run_id", "sn_num").agg(
        F.max(F.col("outcome") == "hit").alias("hit"), F.max(F.col("outcome") == "miss").alias("missed"))
    order = Window.partitionBy("run_id").orderBy("sn_num")
    walked = ids.withColumn("miss", F.col("missed") & ~F.col("hit")).withColumns({
        "hits": F.count_if("hit").over(order), "misses": F.count_if("miss").over(order), "place": F.row_number().over(order)})
    in_row = F.count_if("miss").over(Window.partitionBy("run_id", "hits").orderBy("sn_num"))
    limit = F.lit(False) if most_hits is None else F.col("hit") & (F.col("hits") == most_hits)
    reason = F.when(limit, "limit").when(F.col("miss") & (in_row == max_misses), "misses")
    here = F.struct("sn_num", "reason", "hits", "misses", "place")
    ends = walked.withColumn("reason", reason).groupBy("run_id").agg(
        F.min(F.when(F.col("reason").isNotNull(), here)).alias("stop"), F.max(here).alias("end"))
    at = F.coalesce("stop", "end")
    return ends.select("run_id", F.coalesce("stop.reason", F.lit("end")).alias("stop_reason"), at.sn_num.alias("last_sn"),
                       at.hits.alias("hits"), at.misses.alias("misses"), (F.col("end.place") - at.place).cast("long").alias("remaining"))


#: What a source knows of an ID: a stored trial, a hit, a miss or page without trial, attempts, and the last of them.
EVIDENCE = {"stored": "boolean", "hit": "boolean", "absent": "boolean", "attempts": "long", "last_attempt": "timestamp_ntz"}


def evidence(rows: DataFrame, **known: Column) -> DataFrame:
    """``sn_num`` and what ``rows`` (with ``sn_num`` or ``sn``) know of it, one row per ID; keys that are no plain ID are left out."""
    if "sn_num" not in rows.columns:
        trimmed = ustrip(F.col("sn"))
        rows = rows.withColumn("sn_num", F.when(trimmed.rlike("^[1-9][0-9]*$"), trimmed.try_cast("long")))
    told = [known.get(c, F.lit(None)).cast(kind).alias(c) for c, kind in EVIDENCE.items()]
    return _joined_evidence(rows.filter(F.col("sn_num").isNotNull()).select("sn_num", *told))


def _joined_evidence(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sn_num").agg(*[(F.sum if c == "attempts" else F.max)(c).alias(c) for c in EVIDENCE])


def missing_id_causes(missing: DataFrame, sources: list[DataFrame]) -> DataFrame:
    """Why each missing ID is missing: its trial is stored elsewhere, was lost, is absent, or was never tried.

    ``sources`` are tables of ``evidence``, each with one row per ID, so one
    join of narrow rows settles all IDs.
    """
    known = _joined_evidence(reduce(DataFrame.unionByName, sources))
    cause = F.when(F.col("stored"), "stored").when(F.col("hit"), "lost").when(F.col("absent"), "absent").otherwise("untried")
    return missing.select("sn_num").join(known, "sn_num", "left").select(
        "sn_num", cause.alias("cause"), F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"), "last_attempt")
