"""Quality classifier: a sparse ensemble of plain rules over text statistics.

Shallow decision trees are grown on labelled texts. Every path from a root to
a node is a rule, a conjunction of limits on statistics such as "few distinct
words and short lines". A logistic model with a lasso penalty gives weights to
the rules and drops most of them. What remains can be read by a person, and
becomes one Spark column expression that scores any table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_, eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialscope.llm.quality import text_measures
from trialscope.llm.work import stored, table

#: Labelled texts that the rules are fitted on, at most.
LABELLED_TEXTS = 20_000

#: Trees, and conditions in a rule at most.
TREES, DEPTH = 30, 3

#: Strength of the lasso penalty: a higher one leaves fewer rules.
PENALTY = 0.002

#: Steps of the fit at most, and the tasks that each step is spread over: the rows are bounded, and each step is a job.
STEPS, TASKS = 50, 4

#: A text is taken as good from this score.
LEAST_SCORE = 0.3

#: Statistics of a text. Shares are of its words, its lines or its bytes other than white space.
STATISTICS = [
    "words", "word_bytes", "words_per_line", "distinct_words", "doubled_words", "words_in_repeats", "repeated_lines",
    "capitals", "digits", "symbols", "bars", "exclamations", "full_stops", "other_marks", "beyond_ascii",
]

_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "symbols": b"#*$%&<>{}[]\\^~_=+@", "bars": b"|",
    "exclamations": b"!?", "full_stops": b".", "other_marks": b",;:'\"()-/", "beyond_ascii": bytes(range(128, 256)),
}


def text_statistics(text: bytes) -> list[float]:
    """The ``STATISTICS`` of one text; all are 0 for a text without words."""
    words, lines = text.split(), sum(1 for x in text.split(b"\n") if x and not x.isspace())
    if not words:
        return [0.0] * len(STATISTICS)
    _, _, _, repeated_lines, in_repeats = text_measures(text)
    n, size = len(words), sum(map(len, words))
    found = {
        "words": n, "word_bytes": size / n, "words_per_line": n / lines, "distinct_words": len(set(words)) / n,
        "doubled_words": sum(map(eq, words, words[1:])) / n, "words_in_repeats": in_repeats / n, "repeated_lines": repeated_lines / lines,
        **{name: (len(text) - len(text.translate(None, some))) / size for name, some in _CLASSES.items()},
    }
    return [float(found[name]) for name in STATISTICS]


def with_statistics(documents: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    """``documents`` with a struct of the ``STATISTICS`` of each whole text; null counts as empty."""
    @F.arrow_udf(f"struct<{','.join(f'{s}:double' for s in STATISTICS)}>")
    def measure(texts: pa.Array) -> pa.Array:
        found = np.array([text_statistics(bytes(t.as_buffer()) if t.is_valid else b"") for t in texts], float)
        return pa.StructArray.from_arrays([pa.array(x) for x in found.reshape(-1, len(STATISTICS)).T], STATISTICS)

    return documents.withColumn(name, measure(F.col(text).cast("string")))


@dataclass(frozen=True)
class Rule:
    """Limits on statistics that hold together: each lies above ``low`` and is at most ``high``."""

    limits: tuple[tuple[str, float, float], ...]

    def narrowed(self, name: str, low: float = -math.inf, high: float = math.inf) -> Rule:
        """This rule with one more limit; limits on one statistic are merged."""
        held = {n: (a, b) for n, a, b in self.limits}
        before = held.get(name, (-math.inf, math.inf))
        held[name] = (max(low, before[0]), min(high, before[1]))
        return Rule(tuple((n, *held[n]) for n in sorted(held)))

    def column(self, statistics: str = "statistics") -> Column:
        """Whether the rule holds, as an expression over a struct of statistics."""
        of = F.col(statistics)
        tests = [of[n] > low for n, low, _ in self.limits if low > -math.inf] + [of[n] <= high for n, _, high in self.limits if high < math.inf]
        return reduce(and_, tests)

    def __str__(self) -> str:
        return " and ".join(f"{n} > {low:.4g}" * (low > -math.inf) + " and " * (low > -math.inf and high < math.inf)
                            + f"{n} <= {high:.4g}" * (high < math.inf) for n, low, high in self.limits)


@dataclass(frozen=True)
class Ensemble:
    """Weighted rules and a constant; their sum is the log odds that a text is good."""

    constant: float
    weights: tuple[tuple[Rule, float], ...] = ()

    def score(self, statistics: str = "statistics") -> Column:
        """Likelihood that a text is good, as an expression over a struct of statistics."""
        odds = sum((F.when(rule.column(statistics), F.lit(w)).otherwise(F.lit(0.0)) for rule, w in self.weights), F.lit(self.constant))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))


def tree_rules(node, above: Rule = Rule(())) -> list[Rule]:
    """A rule for each path from the root of a fitted tree to a node below it."""
    if node.subtreeDepth() == 0:
        return []
    name, cut = STATISTICS[node.split().featureIndex()], node.split().threshold()
    sides = [(node.leftChild(), above.narrowed(name, high=cut)), (node.rightChild(), above.narrowed(name, low=cut))]
    return [rule for child, rule in sides for rule in (rule, *tree_rules(child, rule))]


def labelled_statistics(documents: DataFrame, labels: DataFrame, most: int = LABELLED_TEXTS) -> DataFrame:
    """``statistics, good`` of labelled texts: all of them, or the ``most`` that a hash puts first.

    Labels other than 0 and 1 are passed over. An id that has both labels
    counts once with each.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("good")).distinct()
    # At most ``most`` narrow rows, so the broadcast is bounded.
    chosen = F.broadcast(known.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(most))
    texts = documents.select("doc_id", F.col("text").alias("text"))
    return with_statistics(texts.join(chosen, "doc_id")).select("statistics", "good")


def fit_rules(examples: DataFrame, trees: int = TREES, depth: int = DEPTH, penalty: float = PENALTY) -> Ensemble:
    """An ensemble fitted on ``statistics, good``.

    Without examples all texts score one half; if all have one label, there
    are no rules and every text gets the smoothed share of good ones.
    """
    examples = stored(examples, "labelled-statistics").coalesce(TASKS)
    n, good = examples.agg(F.count(F.lit(1)), F.coalesce(F.sum("good"), F.lit(0.0))).first()
    flat = Ensemble(math.log((good + 1) / (n - good + 1)))
    if not 0 < good < n:
        return flat
    rows = examples.select("statistics", "good", array_to_vector(F.array(*[F.col("statistics")[s] for s in STATISTICS])).alias("features"))
    forest = RandomForestClassifier(labelCol="good", numTrees=trees, maxDepth=depth, minInstancesPerNode=5, seed=1).fit(rows)
    rules = list(dict.fromkeys(rule for tree in forest.trees for rule in tree_rules(tree._call_java("rootNode"))))
    if not rules:
        return flat
    held = stored(rows.select("good", F.array(*[r.column().cast("double") for r in rules]).alias("held")), "rules-held").coalesce(TASKS)
    lasso = LogisticRegression(labelCol="good", featuresCol="held_", regParam=penalty, elasticNetParam=1.0, maxIter=STEPS, tol=1e-4)
    fitted = lasso.fit(held.select("good", array_to_vector("held").alias("held_")))
    weights = zip(rules, fitted.coefficients.toArray().tolist())
    return Ensemble(float(fitted.intercept), tuple((rule, w) for rule, w in weights if w))


def with_score(documents: DataFrame, ensemble: Ensemble, text: str = "text") -> DataFrame:
    """``documents`` with ``score``, the likelihood from 0 to 1 that each whole text is good.

    Every row stays. A null text is scored like an empty one. Columns named
    ``score`` and ``statistics`` are replaced.
    """
    return with_statistics(documents, text).withColumn("score", ensemble.score()).drop("statistics")


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its score and verdict; a fifth of them, told by a checksum of the id, is held out of the fit."""
    documents = table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    ensemble = fit_rules(labelled_statistics(documents, table(spark, root, "labels").where(~held_out)))
    return with_score(documents, ensemble).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
