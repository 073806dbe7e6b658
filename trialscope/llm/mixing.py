"""Mixing a corpus to target weights over a tree of domains, languages and sources.

A token budget is handed down the tree by weight. A branch that holds less
than its share takes what it has, and the shortage goes to its siblings; only
what they cannot take either goes back up. Each source then reads its texts in
a seeded order, epoch by epoch, until its budget is spent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialscope.llm.work import broadcast_if_small, stored, table

#: Target weights by level and value; a value that is not listed weighs 1.
WEIGHTS = {
    "domain": {"long-form": 3.0, "short-form": 2.0},
    "lang": {"en": 6.0, "de": 2.0, "fr": 2.0, "es": 2.0},
}

#: Tokens to choose, as a share of the tokens there are, and how often a text may be read.
BUDGET_SHARE, MOST_EPOCHS = 1.0, 4

SEED = 17

#: UTF-8 bytes that make up a token, about.
TOKEN_BYTES = 4

#: Texts of a source among which the end of its budget is looked for, about.
BUCKET_TEXTS = 10_000

BITS = 53


def document_levels(text: str = "text") -> dict[str, Column]:
    """The tree's levels for the documents table, from the top.

    The table names no domain; its long and its short texts are mixed as two.
    """
    long = F.octet_length(F.coalesce(F.col(text), F.lit(""))) >= 4_000
    return {"domain": F.when(long, "long-form").otherwise("short-form"), "lang": F.col("lang"), "source": F.col("source")}


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float, epochs: int) -> DataFrame:
    """``leaves`` (one row each, with ``tokens``) with ``budget``.

    Level by level, siblings share their parent's budget in proportion to
    their weights, none above ``epochs`` times its tokens. That is the level
    ``f`` at which the shares ``min(room, f * weight)`` add up to the budget;
    ordered by room per weight, it is the greatest of what is left for each
    sibling and those after it.
    """
    room = leaves.withColumn("_room", F.col("tokens").cast("double") * epochs)
    given = None
    for depth, level in enumerate(levels):
        above = levels[:depth]
        known = [F.lit(x) for pair in weights.get(level, {}).items() for x in pair]
        weight = F.coalesce(F.try_element_at(F.create_map(*known), F.col(level)), F.lit(1.0)) if known else F.lit(1.0)
        nodes = room.groupBy(*levels[:depth + 1]).agg(F.sum("_room").alias("_room")).withColumn("_weight", weight)
        nodes = nodes.withColumn("_of", F.lit(float(budget))) if given is None else nodes.join(given.withColumnRenamed("budget", "_of"), above)
        family = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        order = family.orderBy(F.when(F.col("_weight") > 0, F.col("_room") / F.col("_weight")).asc_nulls_last(), level)
        earlier = F.coalesce(F.sum("_room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        later = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("_fill", F.when(later > 0, (F.col("_of") - earlier) / later))
        share = F.least("_room", F.greatest(F.max("_fill").over(family), F.lit(0.0)) * F.col("_weight"))
        given = nodes.select(*levels[:depth + 1], F.coalesce(share, F.lit(0.0)).alias("budget"))
    return leaves.join(given, levels)


def _order(epoch: Column, seed: int) -> Column:
    """A text's place in an epoch, from 0 to below 2^53."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("long"), "_mark"), 64 - BITS)


def mixed(documents: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float]], share: float = BUDGET_SHARE,
          epochs: int = MOST_EPOCHS, seed: int = SEED, text: str = "text") -> DataFrame:
    """The chosen ``documents``, once for each ``epoch`` in which they are read, with ``tokens``.

    The budget is ``share`` of all tokens, estimated from the texts' lengths.
    A source is read as often as its budget covers it, ``epochs`` times at
    most; the last epoch ends with the text that uses the budget up. Whole
    texts are taken, never parts; a null or empty one has no tokens and is not
    read. A null level is a branch of its own, named ``""``. Repeated rows
    (same id and text) are chosen together. An empty table stays empty. Input
    columns named ``tokens``, ``epoch`` or as a level are replaced.
    """
    names = [f"_level_{k}" for k in range(len(levels))]
    whole = F.coalesce(F.col(text), F.lit(""))
    marks = {"tokens": F.ceil(F.octet_length(whole) / TOKEN_BYTES).cast("long"), "_mark": F.xxhash64("doc_id", whole)}
    marks |= {n: F.coalesce(c.cast("string"), F.lit("")) for n, c in zip(names, levels.values())}
    measured = documents.withColumns(marks).where("tokens > 0")
    narrow = stored(measured.select(*names, "tokens", "_mark"), "text-sizes")

    leaves = stored(narrow.groupBy(*names).agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("_texts")), "leaves")
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0]
    named = {n: weights.get(level, {}) for n, level in zip(names, levels)}
    budgets = leaf_budgets(leaves, names, named, total * share, epochs)
    full = F.floor(F.when(F.col("tokens") > 0, F.col("budget") / F.col("tokens")).otherwise(0)).cast("int")
    plans = budgets.withColumn("_full", full).select(
        *names, "_full", (F.col("budget") - F.col("_full") * F.col("tokens")).alias("_rest"),
        F.ceil(F.col("_texts") / BUCKET_TEXTS).alias("_buckets"))
    plans = stored(plans, "source-plans")

    # Where in the last epoch's order does each source's budget end? First by bucket, then by text.
    ordered = narrow.join(broadcast_if_small(plans.where("_rest > 0")), names).withColumn("_order", _order(F.col("_full"), seed)).withColumn(
        "_bucket", F.floor(F.col("_order") / 2.0**BITS * F.col("_buckets")))

    def last(sums: DataFrame, by: str) -> DataFrame:
        before = F.sum("tokens").over(Window.partitionBy(*names).orderBy(by)) - F.col("tokens")
        return sums.withColumn("_before", before).where("_before < _rest").groupBy(*names).agg(
            F.max(by).alias(by), F.max_by(F.col("_rest") - F.col("_before"), by).alias("_rest"))

    buckets = last(ordered.groupBy(*names, "_rest", "_bucket").agg(F.sum("tokens").alias("tokens")), "_bucket")
    inside = ordered.drop("_rest").join(broadcast_if_small(stored(buckets, "last-buckets")), [*names, "_bucket"])
    ends = last(inside.groupBy(*names, "_rest", "_order").agg(F.sum("tokens").alias("tokens")), "_order")
    cuts = plans.select(*names, "_full").join(ends.select(*names, F.col("_order").alias("_end")), names, "left")
    cuts = broadcast_if_small(stored(cuts, "source-cuts"))

    times = F.col("_full") + F.when(_order(F.col("_full"), seed) <= F.col("_end"), 1).otherwise(0)
    chosen = measured.join(cuts, names).withColumn("_times", times).where("_times > 0")
    read = chosen.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
    return read.withColumns({level: F.col(n) for n, level in zip(names, levels)}).drop("_mark", "_full", "_end", "_times", *names)


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """The documents chosen for one run over the corpus, with the branch and the epoch they are read for."""
    documents = table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    return mixed(documents, document_levels(), WEIGHTS).select("doc_id", *document_levels(), "tokens", "epoch")
