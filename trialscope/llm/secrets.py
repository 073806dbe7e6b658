"""Secrets in texts: keys, passwords and tokens, found by form and by how random they look.

Three patterns find secrets of known form. Other long runs of key characters
are judged by two Markov chains over characters, one of random strings and one
of ordinary words and identifiers: a run is reported if it is likelier
under the first.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.work import stored, table

#: Kinds in the order in which they are listed, with pattern, group to measure and its least length.
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]+", 0, 16),
}

#: Whole runs of key characters that the chains judge.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"

#: Characters the chains tell apart; any other counts as one more.
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STATES = len(ALPHABET) + 1

#: Share of even steps mixed into the chains of random and of ordinary strings.
EVEN_SHARE = {True: 0.5, False: 0.1}

#: Mean log-likelihood ratio per step from which a run is reported.
LEAST_RATIO = 0.0

#: Texts that the samples are taken from, about.
SAMPLE_TEXTS = 5_000


def _spans(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """``start, finish, kind, value`` of each match of ``pattern`` whose ``group`` has ``least`` characters.

    Positions count code points; they are summed from the pieces between the
    matches. Matches that are too short are dropped after matching, so they
    still hide what they overlap.
    """
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = F.arrays_zip(between.alias("gap"), found.alias("match"))
    none = F.array().cast("array<struct<start:int,finish:int,kind:string,value:string>>")

    def add(done: Column, pair: Column) -> Column:
        start = done.at + F.length(pair.gap)
        finish = start + F.length(pair.match)
        value = F.regexp_extract(pair.match, pattern, group)
        span = F.struct(start.alias("start"), finish.alias("finish"), F.lit(kind).alias("kind"), value.alias("value"))
        spans = F.when(F.length(value) >= least, F.array_append(done.spans, span)).otherwise(done.spans)
        return F.struct(finish.alias("at"), spans.alias("spans"))

    matches = F.filter(pairs, lambda p: p.match.isNotNull())
    summed = F.aggregate(matches, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda done: done.spans)
    return F.when(text.rlike(pattern), summed).otherwise(none)


def known_secrets(text: Column) -> Column:
    """Spans of the three known forms, kind by kind."""
    return F.concat(*[_spans(text, kind, *rule) for kind, rule in PATTERNS.items()])


def labelled_samples(documents: DataFrame, text: str = "text", texts: int = SAMPLE_TEXTS) -> DataFrame:
    """``value, random``: values of known secrets, and words of texts without any.

    Taken from about ``texts`` texts, drawn by a hash; the bound holds for any
    size of the table. The drawn texts are stored first: only they are
    searched for known forms.
    """
    rows = documents.count()
    drawn = stored(documents.where(F.pmod(F.xxhash64("doc_id", text), F.lit(max(1, rows // texts))) == 0).select(F.col(text).alias("_text")), "sampled-texts")
    drawn = stored(drawn.select("_text", known_secrets(F.coalesce("_text", F.lit(""))).alias("_known")), "labelled-samples")
    random = drawn.select(F.explode("_known.value").alias("value"), F.lit(True).alias("random"))
    words = F.regexp_extract_all("_text", F.lit("[A-Za-z0-9_-]{2,}+"), F.lit(0))
    return random.unionByName(drawn.where(F.size("_known") == 0).select(F.explode(words).alias("value"), F.lit(False).alias("random")))


def _steps(value: Column) -> Column:
    """Pairs of neighbouring characters of ``value`` (two or more), each as one number below ``STATES**2``."""
    state = lambda at: F.instr(F.lit(ALPHABET), F.substring(value, at, F.lit(1)))
    return F.transform(F.sequence(F.lit(1), F.length(value) - 1), lambda at: state(at) * STATES + state(at + 1))


def _looks_random(value: Column, ratios: list[float], least_ratio: float) -> Column:
    steps, model = _steps(value), F.array(*[F.lit(r) for r in ratios])
    return F.aggregate(steps, F.lit(0.0), lambda total, step: total + F.get(model, step)) >= least_ratio * F.size(steps)


def train_ratios(samples: DataFrame) -> list[float]:
    """Log ratio of each step's probability in random and in ordinary strings, at ``before * STATES + after``.

    ``samples`` has ``value`` and ``random``. Each chain is mixed with one in
    which all steps are alike, so that a few unseen steps decide nothing. What
    reaches the driver is a count for each pair of characters.
    """
    steps = samples.where(F.length("value") > 1).select("random", F.explode(_steps(F.col("value"))).alias("step"))
    counts = {random: [0] * STATES**2 for random in EVEN_SHARE}
    for random, step, n in steps.groupBy("random", "step").count().collect():
        counts[random][step] = n
    logs = {}
    for random, seen in counts.items():
        totals, even = [sum(seen[k:k + STATES]) for k in range(0, len(seen), STATES)], EVEN_SHARE[random]
        shares = (n / total if (total := totals[k // STATES]) else 1 / STATES for k, n in enumerate(seen))
        logs[random] = [math.log((1 - even) * share + even / STATES) for share in shares]
    return [a - b for a, b in zip(logs[True], logs[False])]


def with_secrets(documents: DataFrame, ratios: list[float], text: str = "text", least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``documents`` with ``secrets``: ``start, finish, kind, value`` of each, by start and then kind.

    Known forms are always reported. A further run of key characters that
    touches none of them is reported as ``random`` if its mean log-likelihood
    ratio is at least ``least_ratio``. Every row stays; a null text has no
    secrets. An input column named ``secrets`` is replaced.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    found = documents.withColumns({"secrets": known_secrets(whole), "_runs": _spans(whole, "random", CANDIDATE)})
    apart = lambda run: ~F.exists("secrets", lambda s: (s.start < run.finish) & (run.start < s.finish))
    free = F.filter("_runs", lambda run: apart(run) & _looks_random(run.value, ratios, least_ratio))
    order = F.array(*[F.lit(k) for k in (*PATTERNS, "random")])
    by_place = F.array_sort(F.concat("secrets", free), lambda a, b: F.when(
        a.start != b.start, a.start - b.start).otherwise(F.array_position(order, a.kind) - F.array_position(order, b.kind)).cast("int"))
    return found.withColumn("secrets", by_place).drop("_runs")


def without_secrets(documents: DataFrame, ratios: list[float], text: str = "text", mark: str = "<secret>",
                    least_ratio: float = LEAST_RATIO) -> DataFrame:
    """``documents`` with ``mark`` in place of every secret that ``with_secrets`` reports.

    Of an assignment only the value goes. Every row stays, and texts without
    secrets stay as they are.
    """
    rules = [(pattern, group, lambda value, least=least: F.length(value) >= least) for pattern, group, least in PATTERNS.values()]
    rules.append((CANDIDATE, 0, lambda value: _looks_random(value, ratios, least_ratio)))
    for pattern, group, secret in rules:
        documents = documents.withColumn(text, _replaced(F.col(text), pattern, group, secret, mark))
    return documents


def _replaced(text: Column, pattern: str, group: int, secret: Callable[[Column], Column], mark: str) -> Column:
    """``text`` with ``mark`` at the end of each match in place of its ``group``, where that is a ``secret``."""
    def join(gap: Column, match: Column) -> Column:
        value = F.regexp_extract(match, pattern, group)
        before = F.substring(match, F.lit(1), F.length(match) - F.length(value))
        return F.concat(gap, F.when(match.isNull(), "").when(secret(value), F.concat(before, F.lit(mark))).otherwise(match))

    pieces = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), join)
    return F.when(text.rlike(pattern), F.array_join(pieces, "")).otherwise(text)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts, spans and a digest of the secrets of every document."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    found = with_secrets(documents, train_ratios(labelled_samples(documents)))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.finish)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(listed(F.filter("secrets", lambda s: s.kind != "random")), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
